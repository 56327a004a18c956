"""Aggregate corpus-wide counts of hashed keys and return them to every block that contains those keys.

Each block sends its distinct keys and their counts, as packed requests, to the reducers that own their hash ranges.
With an all-to-all exchange, messages on a large corpus would shrink to single keys, and the reducer for a hot key would
receive a request from every block. Each sender therefore writes to at most ``fan_out`` reducers. If there are more,
intermediate reducers merge the requests of a few senders, forward them to narrower ranges, and propagate the responses
back. The totals do not depend on the routing.

In the message schemas, ``station`` is the reducer id and ``asker`` is the requester id.
"""

import math
from collections.abc import Sequence
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from beatbook.llm.planes import from_planes, to_planes
from beatbook.llm.steps import PACKED_WRITE_OPTIONS, stored

FAN_OUT = 1024

REQUEST_SCHEMA = (
    "station bigint, asker bigint, first bigint, gaps binary, counts binary"
)
_RESPONSE_SCHEMA = "asker bigint, station bigint, totals binary, distinct bigint"
_MESSAGE_WRITE_OPTIONS = PACKED_WRITE_OPTIONS | {"compression": "zstd"}


class ShuffleStage(NamedTuple):
    """One tier of reducers, with ``ranges`` hash ranges, each salted by requester id into ``lanes`` buckets."""

    ranges: int
    lanes: int

    def questions(
        self, requester_id: int, hashes: np.ndarray, counts: np.ndarray
    ) -> pa.RecordBatch:
        """Build one request per target reducer from a requester's sorted distinct ``hashes`` and their ``counts``."""
        range_ids = (
            (hashes >> np.uint64(32)) * np.uint64(self.ranges) >> np.uint64(32)
        ).view(np.int64)
        bounds = np.flatnonzero(np.diff(range_ids, prepend=-1, append=-1))
        range_slices = [slice(start, stop) for start, stop in pairwise(bounds)]
        salt = xxhash.xxh3_64_intdigest(requester_id.to_bytes(8)) % self.lanes
        return pa.record_batch(
            {
                "station": range_ids[bounds[:-1]] * self.lanes + salt,
                "asker": np.full(len(range_slices), requester_id),
                "first": hashes[bounds[:-1]].view(np.int64),
                "gaps": [
                    to_planes(np.diff(hashes[part], prepend=hashes[part.start]))
                    for part in range_slices
                ],
                "counts": [to_planes(counts[part]) for part in range_slices],
            }
        )


def plan_shuffle_stages(
    min_reducers: int, fan_out: int = FAN_OUT
) -> list[ShuffleStage]:
    """Plan the fewest stages that end in at least ``min_reducers`` ranges. All stages have the same reducer count."""
    if fan_out < 2:
        raise ValueError("fan_out must be at least 2")
    n_stages = next(depth for depth in count(1) if fan_out**depth >= min_reducers)
    stage_fan_out = min(fan_out, math.ceil(min_reducers ** (1 / n_stages)))
    return [
        ShuffleStage(stage_fan_out**stage, stage_fan_out ** (n_stages - stage))
        for stage in range(1, n_stages + 1)
    ]


def resolve_count_requests(
    questions: DataFrame, next_stages: Sequence[ShuffleStage]
) -> DataFrame:
    """Compute and materialise the responses to one stage's requests, recursing through ``next_stages``.

    Use :func:`unpack_totals` to decode the responses for one ``asker``. The ``distinct`` column sums to the number of
    keys with a non-zero total.
    """
    if not next_stages:
        return stored(
            questions.groupBy("station").applyInArrow(
                _reduce_requests, _RESPONSE_SCHEMA
            ),
            "totals",
            _MESSAGE_WRITE_OPTIONS,
        )

    def forward_requests(requests: pa.Table) -> pa.Table:
        reducer = _CountReducer(requests)
        return pa.table(
            next_stages[0].questions(
                requests["station"][0].as_py(), reducer.hashes, reducer.counts
            )
        )

    grouped_requests = stored(questions, "questions", _MESSAGE_WRITE_OPTIONS).groupBy(
        "station"
    )
    responses = resolve_count_requests(
        grouped_requests.applyInArrow(forward_requests, REQUEST_SCHEMA), next_stages[1:]
    )
    return stored(
        grouped_requests.cogroup(responses.groupBy("asker")).applyInArrow(
            _propagate_responses, _RESPONSE_SCHEMA
        ),
        "totals",
        _MESSAGE_WRITE_OPTIONS,
    )


def unpack_totals(answers: pa.Table) -> np.ndarray:
    """Decode the totals from one requester's responses, in the order of its hashes."""
    return np.concatenate(
        list(map(from_planes, answers.sort_by("station")["totals"].to_pylist()))
    ).view(np.int64)


class _CountReducer:
    """Merges the requests sent to one reducer into sorted distinct ``hashes`` and their summed ``counts``."""

    def __init__(self, questions: pa.Table):
        bases = questions["first"].to_numpy().view(np.uint64)
        deltas = map(from_planes, questions["gaps"].to_pylist())
        request_hashes = [
            base + delta.cumsum() for base, delta in zip(bases, deltas, strict=True)
        ]
        partial_counts = np.concatenate(
            list(map(from_planes, questions["counts"].to_pylist()))
        )
        self.hashes, self._places = np.unique(
            np.concatenate(request_hashes), return_inverse=True
        )
        self.counts = np.bincount(self._places, partial_counts).astype(np.int64)
        self._cuts = np.cumsum([len(hashes) for hashes in request_hashes])[:-1]
        self._addresses = {"asker": questions["asker"], "station": questions["station"]}

    def replies(self, totals: np.ndarray, n_distinct: int) -> pa.Table:
        """Build one response per request with the ``totals`` of its hashes. Only the first carries ``n_distinct``."""
        packed = list(map(to_planes, np.split(totals[self._places], self._cuts)))
        return pa.table(
            {
                **self._addresses,
                "totals": packed,
                "distinct": [n_distinct] + [0] * len(self._cuts),
            }
        )


def _reduce_requests(questions: pa.Table) -> pa.Table:
    reducer = _CountReducer(questions)
    return reducer.replies(reducer.counts, np.count_nonzero(reducer.counts))


def _propagate_responses(questions: pa.Table, answers: pa.Table) -> pa.Table:
    return _CountReducer(questions).replies(
        unpack_totals(answers), answers["distinct"].to_numpy().sum()
    )
