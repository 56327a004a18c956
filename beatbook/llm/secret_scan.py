"""Detect credentials in text and classify them by how widely they occur in the corpus.

A tutorial key appears under many owners, while a leaked key appears under one, however often it is repeated.
Candidates are therefore hashed, and distinct repositories and owners are counted per hash across the corpus. Only
built-in Spark functions are used, and the aggregates contain hashes, never plaintext credentials.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from beatbook.llm import spans
from beatbook.llm.steps import stored

COPIED_OWNER_THRESHOLD = 5
COPIED_REPOSITORY_THRESHOLD = 10
REDACTION_MARKER = "<SECRET>"

# Rows that share a credential are salted across up to this many join keys to limit skew.
_SALT_BUCKETS = 1024

# Placeholder values contain a known keyword or consist mostly of runs of a repeated character.
_PLACEHOLDER_PATTERN = (
    r"(?i:example|sample|dummy|placeholder|change_?me|redacted|^your[_-])"
)
_REPEATED_CHAR_PATTERN = r"(.)\1{7,}+"
_PEM_FORMATTING_PATTERN = r"-----(?:BEGIN|END) [A-Z ]{0,20}PRIVATE KEY-----|\s++"


@dataclass(frozen=True)
class SecretRule:
    """Detection rule for one type of credential.

    The ``credential`` regex captures the value at the end of a match, which must have at least ``min_length``
    characters. Matches of ``core`` rules are always reported; others only if classified as live. A credential that
    matches the ``telltale`` regex is a placeholder.
    """

    name: str
    pattern: str
    credential: str = "(?s)(.*)"
    min_length: int = 1
    core: bool = False
    telltale: str = _PLACEHOLDER_PATTERN


_ASSIGNMENT_PATTERN = r"""(?i)(?=[psta])(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]++)"""
# API key prefixes used by GitHub, GitLab, Slack, Stripe, Google, npm and Hugging Face.
_VENDOR_PREFIXES = "gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|AIza|npm_|hf_"
_URL_PASSWORD_PATTERN = r"://[^\s/:@]*+:([^\s/@]++)"

SECRET_RULES = (
    SecretRule(
        "assign",
        _ASSIGNMENT_PATTERN,
        credential=_ASSIGNMENT_PATTERN,
        min_length=8,
        core=True,
    ),
    SecretRule("access", "AKIA[A-Z0-9]{12,}+", core=True),
    SecretRule("hex", "[0-9a-f]{32,}+", core=True),
    SecretRule(
        "vendor",
        rf"(?<![A-Za-z0-9_-])(?:{_VENDOR_PREFIXES})(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{{20,}}+",
    ),
    SecretRule(
        "jwt",
        r"eyJ(?<![A-Za-z0-9_-]eyJ)[A-Za-z0-9_-]{8,}+\.eyJ[A-Za-z0-9_-]{8,}+\.[A-Za-z0-9_-]{16,}+",
    ),
    SecretRule("bearer", r"Bearer [A-Za-z0-9+/_.=-]{20,}+", credential="Bearer (.*)"),
    SecretRule(
        "url_password",
        f"{_URL_PASSWORD_PATTERN}(?=@)",
        credential=_URL_PASSWORD_PATTERN,
        min_length=6,
    ),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]{32,}+(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
        # Treat a full line of Base64 as key material, even if it happens to contain a placeholder keyword.
        telltale=rf"(?s)^(?!.*[A-Za-z0-9+/]{{64}}).*{_PLACEHOLDER_PATTERN}",
    ),
)


def with_secrets(
    docs: DataFrame,
    *,
    repository: str,
    owner: str,
    text: str = "text",
    keep: Sequence[str] = ("*",),
    min_copied_owners: int = COPIED_OWNER_THRESHOLD,
    min_copied_repos: int = COPIED_REPOSITORY_THRESHOLD,
) -> DataFrame:
    """Return each row's ``keep`` columns plus ``secrets``, sorted by start offset and then :data:`SECRET_RULES` order.

    Each secret has its ``kind``, the match's ``start`` and ``end``, the credential's ``value_start`` and SHA-256
    ``digest``, the number of ``repositories`` and ``owners`` it appears under, and a ``verdict``:

    - ``copied`` if it appears under at least ``min_copied_owners`` owners and ``min_copied_repos`` repositories;
    - ``placeholder`` if it is less common but clearly a dummy value;
    - ``live`` otherwise.

    Texts are scanned in full regardless of length; null and empty texts get an empty list. Null owners and
    repositories are not counted, so missing provenance never marks a credential as copied. Duplicate rows are preserved
    but counted once. An existing ``secrets`` column is replaced, and empty input produces an empty result.
    """
    classified_df = _classify_secrets(
        docs, repository, owner, text, keep, min_copied_owners, min_copied_repos
    )
    doc_cols = [
        F.col("doc")[name].alias(name)
        for name in classified_df.schema["doc"].dataType.names
        if name.lower() != "secrets"
    ]
    return classified_df.select(*doc_cols, "secrets")


def redact_secrets(
    docs: DataFrame,
    *,
    repository: str,
    owner: str,
    text: str = "text",
    min_copied_owners: int = COPIED_OWNER_THRESHOLD,
    min_copied_repos: int = COPIED_REPOSITORY_THRESHOLD,
) -> DataFrame:
    """Replace credentials that :func:`with_secrets` classifies as live with a redaction marker, preserving nulls."""
    classified_df = _classify_secrets(
        docs, repository, owner, text, ["*"], min_copied_owners, min_copied_repos
    )
    live_secrets = F.filter("secrets", lambda secret: secret.verdict == "live")
    value_spans = F.transform(
        live_secrets, lambda secret: secret.withField("start", secret.value_start)
    )
    redacted = spans.replace_spans(
        F.col("doc")[text], value_spans, lambda _: F.lit(REDACTION_MARKER)
    )
    return classified_df.select(
        *(
            (redacted if name == text else F.col("doc")[name]).alias(name)
            for name in docs.columns
        )
    )


def _classify_secrets(
    docs: DataFrame,
    repository: str,
    owner: str,
    text: str,
    keep: Sequence[str],
    min_owners: int,
    min_repos: int,
) -> DataFrame:
    """Return each row as a ``doc`` struct with its ``secrets``. Only rows containing a candidate are shuffled."""
    content = F.coalesce(F.col(text).cast("string"), F.lit(""))
    scanned_df = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.struct(*keep).alias("doc"),
        F.col(owner).cast("string").alias("owner"),
        F.col(repository).cast("string").alias("repository"),
        F.concat(
            *(
                _candidates(content, rule, rank)
                for rank, rule in enumerate(SECRET_RULES)
            )
        ).alias("candidates"),
    )
    scanned_df = stored(scanned_df, "candidates")

    occurrences_df = scanned_df.select(
        "row", "owner", "repository", F.inline("candidates")
    )
    occurrences_df = occurrences_df.withColumn(
        "salt", F.pmod(F.xxhash64("row"), F.lit(_SALT_BUCKETS))
    )
    digest_counts_df = occurrences_df.groupBy("digest").agg(
        F.count_distinct("owner", "repository").alias("repositories"),
        F.count_distinct("owner").alias("owners"),
        F.collect_set("salt").alias("salt"),
    )
    is_copied = (F.col("owners") >= min_owners) & (F.col("repositories") >= min_repos)
    verdict = (
        F.when(is_copied, "copied")
        .when(F.col("placeholder"), "placeholder")
        .otherwise("live")
    )
    secret = F.expr(
        "struct(start, rank, kind, `end`, value_start, core, digest, repositories, owners, verdict)"
    )
    sorted_secrets = F.transform(
        F.sort_array(F.collect_list(secret)), lambda finding: finding.dropFields("rank")
    )
    row_secrets_df = (
        occurrences_df.join(
            digest_counts_df.withColumn("salt", F.explode("salt")), ["digest", "salt"]
        )
        .withColumn("verdict", verdict)
        .where("core OR verdict = 'live'")
        .groupBy("row")
        .agg(sorted_secrets.alias("secrets"))
    )

    empty_secrets = F.array().cast(row_secrets_df.schema["secrets"].dataType)
    matched_df = scanned_df.where(F.size("candidates") > 0).join(
        row_secrets_df, "row", "left"
    )
    unmatched_df = scanned_df.where(F.size("candidates") == 0).select(
        "doc", empty_secrets.alias("secrets")
    )
    return unmatched_df.unionByName(
        matched_df.select("doc", F.coalesce("secrets", empty_secrets).alias("secrets"))
    )


def _candidates(text: Column, rule: SecretRule, rank: int) -> Column:
    def build_candidate(span: Column, credential: Column) -> Column:
        return F.struct(
            F.lit(rule.name).alias("kind"),
            F.lit(rank).alias("rank"),
            F.lit(rule.core).alias("core"),
            span.start.alias("start"),
            span.end.alias("end"),
            (span.end - F.length(credential)).alias("value_start"),
            F.sha2(credential, 256).alias("digest"),
            _is_placeholder(credential, rule).alias("placeholder"),
        )

    def extract_candidate(span: Column) -> Column:
        return spans.let(
            F.regexp_extract(span.value, rule.credential, 1),
            lambda value: build_candidate(span, value),
        )

    candidates = F.transform(spans.find_spans(text, rule.pattern), extract_candidate)
    return F.filter(
        candidates, lambda match: match.end - match.value_start >= rule.min_length
    )


def _is_placeholder(credential: Column, rule: SecretRule) -> Column:
    body = F.regexp_replace(credential, _PEM_FORMATTING_PATTERN, "")
    is_repetitive = 2 * F.length(
        F.regexp_replace(body, _REPEATED_CHAR_PATTERN, "")
    ) < F.length(body)
    return (
        credential.rlike(rule.telltale)
        | is_repetitive
        | body.isin("", REDACTION_MARKER)
    )
