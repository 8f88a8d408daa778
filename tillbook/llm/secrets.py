"""Detect credentials and use their ownership to distinguish copied examples from live secrets.

A value published by many unrelated owners comes from documentation or a template. A value with a
single owner is probably real, however many repositories contain it. Only hashes of the values are
shuffled or stored, and all processing uses DataFrame operations.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.columns import (
    let,
    null_to_empty,
    row_key,
    unpack_row,
    join_annotations,
)
from tillbook.operators.joins import lookup
from tillbook.sources.scratch import Scratch


@dataclass(frozen=True)
class Detector:
    """A regex rule whose capture `group` is the secret value. The group must end the match."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1
    # Base findings are always reported. Others are reported only if classified as live.
    base: bool = False


DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_chars=6,
        base=True,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}", base=True),
    Detector("hex", r"[0-9a-f]{24,}", base=True),
    Detector(
        "provider",
        r"(?=[gxsrAnh])(?<![\w-])"
        r"(?:gh[pousr]_|github_pat_|glpat-|xox[abprs]-|[sr]k_live_|sk-|AIza|npm_|hf_)[\w-]{20,}",
    ),
    Detector("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Detector("bearer", r"Bearer +([\w.~+/-]{20,}=*)", group=1),
    Detector("url_password", r"://[^\s:/@]++:([^\s/@]{6,}+)(?=@)", group=1),
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s\\]++-----END [A-Z ]*PRIVATE KEY-----",
    ),
)
PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|changeme|placeholder|redacted|your[_-]|x{6}|\$\{|\{\{"
)
MIN_DISTINCT_CHARS = 5


@dataclass(frozen=True)
class SecretPolicy:
    """The detectors to run and the columns that identify a document's owner and repository."""

    repository: str = "doc_id"
    owner: str = "source"
    # A value is classified as a copied example when it reaches both thresholds.
    example_owners: int = 3
    example_repositories: int = 5
    detectors: tuple[Detector, ...] = DETECTORS


def _extract_matches(text: Column, rank: int, detector: Detector) -> Column:
    """Return each match's value and its end offset relative to the end of the previous match."""
    pattern = F.lit(detector.pattern)

    def build_match_structs(full_matches: Column) -> Column:
        parts = F.arrays_zip(
            F.slice(F.split(text, detector.pattern), 1, F.size(full_matches)).alias(
                "gap"
            ),
            full_matches.alias("whole"),
            F.regexp_extract_all(text, pattern, detector.group).alias("value"),
        )
        return F.transform(
            parts,
            lambda part: F.struct(
                F.lit(rank).alias("rank"),
                (F.length(part["gap"]) + F.length(part["whole"])).alias("step"),
                (F.octet_length(part["gap"]) + F.octet_length(part["whole"])).alias(
                    "byte_step"
                ),
                F.length(part["whole"]).alias("match_chars"),
                part["value"].alias("value"),
            ),
        )

    matches = let(F.regexp_extract_all(text, pattern, 0), build_match_structs)
    return F.when(text.rlike(detector.pattern), matches).otherwise(F.array())


def _find_candidates(docs: DataFrame, policy: SecretPolicy) -> DataFrame:
    """Return the offsets and value hash of each match that meets its detector's minimum length."""

    def get_detector_field(field: str) -> Column:
        return F.lit([getattr(detector, field) for detector in policy.detectors])[
            F.col("rank")
        ]

    text, value = F.col("text"), F.col("value")
    matches = F.concat(
        *(_extract_matches(text, *ranked) for ranked in enumerate(policy.detectors))
    )
    has_enough_distinct_chars = (
        F.size(F.array_distinct(F.split(value, ""))) >= MIN_DISTINCT_CHARS
    )
    running_window = Window.partitionBy("key", "owner", "repository", "rank").orderBy(
        "position"
    )
    return (
        docs.select(
            row_key().alias("key"),
            F.xxhash64(policy.owner).alias("owner"),
            F.xxhash64(policy.owner, policy.repository).alias("repository"),
            F.make_valid_utf8(null_to_empty("text")).alias("text"),
        )
        .select(
            "key",
            "owner",
            "repository",
            F.posexplode(matches).alias("position", "match"),
        )
        .select("key", "owner", "repository", "position", "match.*")
        .withColumns(
            {
                "fingerprint": F.sha2(value, 256),
                "chars": F.length(value),
                "bytes": F.octet_length(value),
                "plausible": has_enough_distinct_chars
                & ~value.rlike(PLACEHOLDER_PATTERN),
            }
        )
        .drop("value")
        .distinct()
        .withColumns(
            {
                "end": F.sum("step").over(running_window),
                "byte_end": F.sum("byte_step").over(running_window),
            }
        )
        .filter(F.col("chars") >= get_detector_field("min_chars"))
        .withColumns(
            {
                "kind": get_detector_field("kind"),
                "base": get_detector_field("base"),
                "start": F.col("end") - F.col("chars"),
                "match_start": F.col("end") - F.col("match_chars"),
                "byte_start": F.col("byte_end") - F.col("bytes"),
            }
        )
        .drop("position", "step", "byte_step", "match_chars", "chars", "bytes")
    )


def find_secrets(docs: DataFrame, policy: SecretPolicy = SecretPolicy()) -> DataFrame:
    """Return one row per candidate secret in a document, classified by corpus-wide prevalence.

    `key.doc_id` identifies the document. `start` and `end` are the value's code point offsets, and
    `byte_start` and `byte_end` its byte offsets. Ends are exclusive, and a prefix such as `token=`
    is excluded. The full match, including the prefix, runs from code point `match_start` to `end`.

    `n_owners` and `n_repositories` are distinct counts for the value's `fingerprint`. `verdict` is
    `example` for widely copied values, `placeholder` for likely dummy values, and otherwise `live`.
    A null owner or repository counts as a distinct value, and duplicate rows count once.
    """
    scratch = Scratch(docs.sparkSession)
    candidates = scratch.spill(_find_candidates(docs, policy))
    fingerprint_counts = (
        candidates.groupBy("fingerprint", "owner")
        .agg(F.count_distinct("repository").alias("repositories"))
        .groupBy("fingerprint")
        .agg(
            F.count("*").alias("n_owners"),
            F.sum("repositories").alias("n_repositories"),
        )
    )
    shared_fingerprints = scratch.spill(fingerprint_counts.filter("n_repositories > 1"))
    is_example = (F.col("n_owners") >= policy.example_owners) & (
        F.col("n_repositories") >= policy.example_repositories
    )
    verdict = F.when(is_example, "example").when(F.col("plausible"), "live")
    return (
        lookup(candidates, shared_fingerprints, "fingerprint", "key")
        .fillna(1, ["n_owners", "n_repositories"])
        .withColumn("verdict", verdict.otherwise("placeholder"))
        .drop("owner", "repository", "plausible")
        .distinct()
    )


def _with_secrets(docs: DataFrame, policy: SecretPolicy) -> DataFrame:
    span = F.struct(
        "start",
        "rank",
        "end",
        "kind",
        "base",
        "verdict",
        "byte_start",
        "byte_end",
        "match_start",
    )
    findings = (
        find_secrets(docs, policy)
        .filter("base OR verdict = 'live'")
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(span)).alias("secrets"))
    )
    return join_annotations(docs, Scratch(docs.sparkSession).spill(findings))


def scan_secrets(docs: DataFrame, policy: SecretPolicy = SecretPolicy()) -> DataFrame:
    """Add a `secrets` column with each row's base findings and any other live findings.

    Findings are sorted by start offset, then by detector order. Null and empty texts have none,
    and long texts are scanned in full. Duplicate rows are preserved, null ids are allowed, and an
    existing `secrets` column is replaced. Empty input returns no rows.
    """
    return unpack_row(
        _with_secrets(docs, policy), secrets=F.coalesce("secrets", F.array())
    )


def _merge_span_offsets(spans: Column) -> Column:
    """Return the union of the spans as alternating start and end byte offsets."""

    def merge_bounds(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        gaps = F.transform(ends, lambda end, i: F.array(end, F.get(starts, i + 1)))
        nonempty_gaps = F.flatten(F.filter(gaps, lambda gap: gap[0] < gap[1]))
        return F.concat(F.slice(starts, 1, 1), nonempty_gaps, F.slice(ends, -1, 1))

    starts = F.sort_array(spans["byte_start"])
    ends = F.sort_array(spans["byte_end"])
    return let(F.struct(starts.alias("starts"), ends.alias("ends")), merge_bounds)


def redact_secrets(
    docs: DataFrame, policy: SecretPolicy = SecretPolicy(), mask: str = "[SECRET]"
) -> DataFrame:
    """Mask each value reported by `scan_secrets` in `text`, leaving everything else unchanged.

    Overlapping or adjacent values share one mask. Null text stays null.
    """

    def split_around_secrets(inputs: Column) -> Column:
        content = inputs["content"]
        offsets = inputs["cuts"]
        return F.transform(
            F.sequence(F.lit(0), F.size(offsets) - 2, F.lit(2)),
            lambda i: F.substring(
                content, offsets[i] + 1, offsets[i + 1] - offsets[i]
            ).cast("string"),
        )

    text = F.col("row.text")
    secrets = F.col("secrets")
    content = F.make_valid_utf8(text).cast("binary")
    offsets = F.concat(
        F.array(F.lit(0)), _merge_span_offsets(secrets), F.array(F.length(content))
    )
    inputs = F.struct(
        content.alias("content"), offsets.cast("array<int>").alias("cuts")
    )
    masked = F.array_join(let(inputs, split_around_secrets), mask)
    return unpack_row(
        _with_secrets(docs, policy),
        text=F.when(F.size(secrets) > 0, masked).otherwise(text),
    )
