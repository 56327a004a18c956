"""Find, format and replace text spans within each row using built-in Spark functions.

Offsets are zero-based code point positions, and end offsets are exclusive. No step rescans the text per span, so long
texts with many spans remain cheap to process.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCAN_CHUNK_SIZE = 256
_CODE_POINT_BYTES = 4
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}".encode("utf-32-be")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` references it in a loop."""
    return F.transform(F.array(value), body)[0]


def find_spans(text: Column, pattern: str) -> Column:
    """Return the ``start``, ``end`` and ``value`` of the leftmost non-overlapping regex matches.

    ``pattern`` must never produce an empty match.
    """

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        ends = _prefix_scan(
            F.zip_with(
                gaps, matches, lambda gap, value: F.length(gap) + F.length(value)
            ),
            _sum,
        )
        return F.when(
            F.size(matches) > 0, F.zip_with(matches, ends, build_span)
        ).otherwise(F.array())

    def build_span(value: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(value)).alias("start"),
            end.alias("end"),
            value.alias("value"),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def with_excerpts(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """Return ``body(slice_text)``, where ``slice_text(start, end)`` slices ``text`` without scanning from its start."""

    def apply_body(utf32_bytes: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            byte_slice = F.substring(
                utf32_bytes,
                start * _CODE_POINT_BYTES + 1,
                (end - start) * _CODE_POINT_BYTES,
            )
            return F.decode(F.concat(F.lit(_BYTE_ORDER_MARK), byte_slice), "UTF-32")

        return body(slice_text)

    return let(F.encode(text, "UTF-32"), apply_body)


def format_spans(spans: Column) -> Column:
    """Format the spans as a comma-separated list of ``kind:start:end``."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def replace_spans(
    text: Column, spans: Column, marker: Callable[[Column], Column]
) -> Column:
    """Replace each span in ``text`` with ``marker(span)``. Overlapping spans are merged and use the first marker."""

    def apply_edits(
        edits: Column, slice_text: Callable[[Column, Column], Column]
    ) -> Column:
        def build_fragment(edit: Column, prev_end: Column) -> Column:
            fragment = F.concat(slice_text(prev_end, edit.start), edit.marker)
            return F.when(edit.isNull(), slice_text(prev_end, F.length(text))).when(
                edit.start >= prev_end, fragment
            )

        prev_ends = F.array_prepend(_prefix_scan(edits.end, _greatest), 0)
        return F.array_join(F.zip_with(edits, prev_ends, build_fragment), "")

    def build_edit(span: Column) -> Column:
        return F.struct(
            span.start.alias("start"),
            span.end.alias("end"),
            marker(span).alias("marker"),
        )

    sorted_edits = F.sort_array(F.transform(spans, build_edit))
    rewritten = with_excerpts(
        text,
        lambda slice_text: let(
            sorted_edits, lambda edits: apply_edits(edits, slice_text)
        ),
    )
    return F.when(F.size(spans) > 0, rewritten).otherwise(text)


def _sum(left: Column, right: Column) -> Column:
    return left + right


def _greatest(left: Column, right: Column) -> Column:
    return F.greatest(left, right)


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Return the running sum or maximum of a non-empty array of non-negative ``numbers``.

    Appending to an array copies it, so the scan runs in small chunks, each seeded with the aggregate of earlier chunks.
    """

    def scan(chunk: Column, seed: Column) -> Column:
        return F.aggregate(
            chunk,
            F.array(seed),
            lambda acc, x: F.array_append(acc, combine(F.element_at(acc, -1), x)),
        )

    def split_into_chunks(values: Column) -> Column:
        chunk_starts = F.sequence(F.lit(1), F.size(values), F.lit(_SCAN_CHUNK_SIZE))
        return F.transform(
            chunk_starts, lambda start: F.slice(values, start, _SCAN_CHUNK_SIZE)
        )

    def scan_chunks(chunks: Column) -> Column:
        totals = F.transform(
            chunks, lambda chunk: F.aggregate(chunk, F.lit(0), combine)
        )
        seeds = F.slice(scan(totals, F.lit(0)), 1, F.size(chunks))
        return F.flatten(
            F.zip_with(
                chunks,
                seeds,
                lambda chunk, seed: F.slice(scan(chunk, seed), 2, _SCAN_CHUNK_SIZE),
            )
        )

    return let(let(numbers, split_into_chunks), scan_chunks)
