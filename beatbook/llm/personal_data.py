"""Detect personal data (PII): regexes find candidates, checksums validate them, and context words adjust their score.

All logic uses row-level column expressions, so a scan needs no shuffle or Python UDF. The patterns use possessive
quantifiers and lookbehinds so that long runs of letters or digits match in linear time without growing the stack.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatbook.llm import spans

MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 40
CONTEXT_WEIGHT = 0.35

# Words suggesting that a nearby number or address is not personal data.
_NEGATIVE_CONTEXT_WORDS = (
    "example|sample|dummy|test|version|order|invoice|serial|isbn|tracking|sku"
)


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Check whether a string of digits ends in a valid Luhn check digit."""

    def luhn_value(digit: Column, index: Column) -> Column:
        return (
            F.when(index % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    values = F.transform(F.split(F.reverse(digits), ""), luhn_value)
    return F.aggregate(values, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Validate the ISO 7064 check digits at positions 3 and 4 of an upper-case alphanumeric account number."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(number < 10, 10).otherwise(100) + number) % 97

    rotated = F.concat(F.substr(account, F.lit(5)), F.left(account, F.lit(4)))
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _is_ip(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )


def _is_card(value: Column) -> Column:
    return F.when(
        F.length(_extract_digits(value)).between(13, 19),
        passes_luhn(_extract_digits(value)),
    )


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


def _is_iban(value: Column) -> Column:
    return passes_mod_97(F.replace(value, F.lit(" ")))


def _is_ssn(value: Column) -> Column:
    return ~value.rlike("^(000|666|9)|-00-|-0000$")


def _is_routing_number(value: Column) -> Column:
    weighted = [
        F.substring(value, index + 1, 1).cast("int") * weight
        for index, weight in enumerate((3, 7, 1) * 3)
    ]
    return sum(weighted) % 10 == 0


# Country codes keyed by IBAN length, from the IBAN registry.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK|FI|FO|GL|NL",
    19: "MK|SI",
    20: "AT|BA|EE|KZ|LT|LU|XK",
    21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ",
    24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN",
    25: "PT",
    26: "IS|TR",
    27: "FR|GR|IT|MC|SM",
    28: "AL|AZ|BY|CY|DO|GT|HU|LB|PL",
    29: "BR|EG|QA|UA",
    30: "JO|KW|MU",
    31: "MT",
}
_IBAN_PATTERN = "|".join(
    f"(?:{countries})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)


@dataclass(frozen=True)
class PiiRule:
    """A detection rule for one type of PII.

    ``hint`` is a cheap prefilter regex that matches every text ``pattern`` matches. ``score`` is the base confidence of
    a validated match, before adjusting for ``context`` words. Matches of a ``core`` rule are reported at any score.
    """

    name: str
    pattern: str
    hint: str
    confirm: Callable[[Column], Column] | None
    score: float
    context: str
    core: bool = False


_PHONE_CONTEXT_WORDS = "phone|telephone|tel|call|mobile|cell|fax"

PII_RULES = (
    PiiRule(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        confirm=None,
        score=0.85,
        context="email|e-mail|mailto|contact|write|reach",
        core=True,
    ),
    PiiRule(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        hint=r"\.[0-9]++\.[0-9]",
        confirm=_is_ip,
        score=0.6,
        context="ip|address|host|client|login",
        core=True,
    ),
    PiiRule(
        "card",
        r"[0-9](?:[ -]?[0-9]){12,}+",
        hint=r"[0-9](?:[ -]?[0-9]){12}",
        confirm=_is_card,
        score=0.65,
        context="card|visa|mastercard|amex|credit|debit|cvv|expires",
        core=True,
    ),
    PiiRule(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        hint=r"\+[0-9]",
        confirm=_is_phone,
        score=0.65,
        context=_PHONE_CONTEXT_WORDS,
        core=True,
    ),
    PiiRule(
        "iban",
        rf"(?=[A-Z]{{2}}[0-9])(?<![A-Za-z0-9])(?:{_IBAN_PATTERN})(?![A-Za-z0-9])",
        hint="[0-9]{2}",
        confirm=_is_iban,
        score=0.85,
        context="iban|account|bank|transfer|bic|swift",
    ),
    PiiRule(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9]|-[0-9])",
        hint="-[0-9]{2}-",
        confirm=_is_ssn,
        score=0.4,
        context="ssn|social security|taxpayer",
    ),
    PiiRule(
        "routing",
        r"(?<![A-Za-z0-9])[0-9]{9}(?![A-Za-z0-9])",
        hint="[0-9]{9}",
        confirm=_is_routing_number,
        score=0.2,
        context="routing|aba|bank",
    ),
    PiiRule(
        "local_phone",
        r"(?=[(2-9])(?<![0-9+]|[0-9][ .-])(?:\([2-9][0-9]{2}\) ?|[2-9][0-9]{2}[.-])[0-9]{3}[.-][0-9]{4}(?![0-9])",
        hint="[0-9]{3}[.-][0-9]{4}",
        confirm=None,
        score=0.35,
        context=_PHONE_CONTEXT_WORDS,
    ),
)


def with_personal_data(
    docs: DataFrame, *, text: str = "text", min_score: float = MIN_SCORE
) -> DataFrame:
    """Add ``personal_data``: the ``kind``, ``start``, ``end``, ``score`` and ``core`` flag of each finding.

    Findings are ordered by rule, as in :data:`PII_RULES`, then by start offset; those of different rules may overlap.
    A match that fails validation is dropped, and its substrings are not retried. Texts are never truncated, and null
    and empty texts get an empty array. All rows, including duplicates, and all other columns are preserved; an
    existing ``personal_data`` column is replaced.
    """
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    # Hints only match these characters, so extract them in one pass and run the hints against that shorter string.
    hint_chars = F.array_join(
        F.regexp_extract_all(content, F.lit(r"[0-9@+][0-9@+ .-]*+"), 0), "|"
    )

    def apply_rules(hint_text: Column) -> Column:
        rule_findings = [
            F.when(
                hint_text.rlike(rule.hint), _find_pii_spans(content, rule, min_score)
            )
            for rule in PII_RULES
        ]
        return F.concat(*(findings.otherwise(F.array()) for findings in rule_findings))

    return docs.withColumn("personal_data", spans.let(hint_chars, apply_rules))


def redact_personal_data(
    docs: DataFrame, *, text: str = "text", min_score: float = MIN_SCORE
) -> DataFrame:
    """Apply :func:`with_personal_data` and replace each finding with a marker such as ``<EMAIL>``, preserving nulls."""
    redacted = spans.replace_spans(
        F.col(text),
        F.col("personal_data"),
        lambda span: F.concat(F.lit("<"), F.upper(span.kind), F.lit(">")),
    )
    return with_personal_data(docs, text=text, min_score=min_score).withColumn(
        text, redacted
    )


def _find_pii_spans(text: Column, rule: PiiRule, min_score: float) -> Column:
    def score_span(span: Column, excerpt: Callable[[Column, Column], Column]) -> Column:
        left_context = excerpt(
            F.greatest(span.start - CONTEXT_CHARACTERS, F.lit(0)), span.start
        )
        context = F.concat_ws(
            " ", left_context, excerpt(span.end, span.end + CONTEXT_CHARACTERS)
        )
        adjustment = spans.let(
            context,
            lambda words: _keyword_indicator(words, rule.context)
            - _keyword_indicator(words, _NEGATIVE_CONTEXT_WORDS),
        )
        score = F.round(
            F.greatest(
                F.lit(0.0),
                F.least(F.lit(1.0), rule.score + CONTEXT_WEIGHT * adjustment),
            ),
            2,
        )
        return F.struct(
            F.lit(rule.name).alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
            score.alias("score"),
            F.lit(rule.core).alias("core"),
        )

    candidates = spans.find_spans(text, rule.pattern)
    validated = (
        F.filter(candidates, lambda span: rule.confirm(span.value))
        if rule.confirm
        else candidates
    )
    findings = spans.with_excerpts(
        text,
        lambda excerpt: F.transform(validated, lambda span: score_span(span, excerpt)),
    )
    return (
        findings
        if rule.core
        else F.filter(findings, lambda span: span.score >= min_score)
    )


def _keyword_indicator(text: Column, keywords: str) -> Column:
    return text.rlike(rf"(?i)\b(?:{keywords})\b").cast("int")
