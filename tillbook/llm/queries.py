"""Named queries that each run a corpus operator over a full table in a data directory."""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import recipe
from tillbook.llm.columns import read_corpus_table, total, extract_words
from tillbook.llm.decontamination import flag_contaminated
from tillbook.llm.html_text import extract_main_text
from tillbook.llm.mixing import mix_to_weights
from tillbook.llm.near_dedup import find_near_duplicate_clusters
from tillbook.llm.quality import LINE_RULES, evaluate_quality
from tillbook.llm.secrets import DETECTORS, scan_secrets
from tillbook.llm.substring_dedup import remove_repeated_passages
from tillbook.llm.suffix_dedup import remove_repeated_bytes
from tillbook.llm.warc import index_captures, read_warc, write_warc
from tillbook.sources.scratch import new_workspace


def load_reference_sql(name: str) -> str:
    """Load a query's DuckDB reference SQL, which reads views named after the input tables."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def _removed_count() -> Column:
    return total(F.transform("spans", lambda span: span["end"] - span["start"])).alias(
        "n_removed"
    )


def benchmark_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that overlap the benchmark and list the matching benchmark items."""
    docs = read_corpus_table(spark, data_dir, "documents")
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return flag_contaminated(docs, benchmark).select(
        "doc_id",
        "contaminated",
        F.sort_array(F.array_distinct("overlaps.item_id")).alias("items"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample training documents to the target weights, with one row per document and epoch."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return mix_to_weights(docs, recipe.training_mixture()).select(
        "doc_id", recipe.domain().alias("domain"), "lang", "source", "epoch", "n_tokens"
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files, then read them back and index the captures."""
    warc_dir = new_workspace(spark, "warc")
    write_warc(read_corpus_table(spark, data_dir, "pages"), warc_dir)
    return index_captures(read_warc(spark, warc_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word metrics, removed line counts and quality filter result."""
    return evaluate_quality(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "reason",
        "lost_chars",
        *(F.col("removed_lines")[rule].alias(f"n_{rule}_lines") for rule in LINE_RULES),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document metrics after removing 13-word passages seen in an earlier document."""
    return remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_words",
        _removed_count(),
        F.sha2(F.array_join(extract_words(F.col("text")), " "), 256).alias(
            "kept_sha256"
        ),
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's credential spans and its counts of live and example credentials.

    A base span covers the full pattern match, so for an assignment it starts at the variable name.
    """

    def adjust_start(span: Column) -> Column:
        start = F.when(span["base"], span["match_start"]).otherwise(span["start"])
        return span.withField("start", start)

    def format_spans(findings: Column) -> Column:
        spans = F.sort_array(F.transform(findings, adjust_start))
        labels = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(labels, ",")

    def count_findings(field: str, value: str) -> Column:
        matching = F.filter("secrets", lambda span: span[field] == value)
        return F.size(matching).cast("long").alias(f"n_{value}")

    return scan_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            count_findings("kind", detector.kind)
            for detector in DETECTORS
            if detector.base
        ),
        F.sha2(format_spans(F.filter("secrets", lambda span: span["base"])), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        count_findings("verdict", "live"),
        count_findings("verdict", "example"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates, and whether it is kept."""
    return find_near_duplicate_clusters(read_corpus_table(spark, data_dir, "documents"))


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document metrics after removing every duplicated 200-byte substring."""
    return remove_repeated_bytes(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        _removed_count(),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
