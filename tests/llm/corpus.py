"""Builders for small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """key row text_a digest block node content path tokens identity rank spans secrets
    overlaps kept reason epoch count size value start shares _share _shares figures""".split()


def words(count: int, seed: object) -> list[str]:
    """Generate a deterministic sequence of random words that is distinct for each seed."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices("ghijklmnopqrstuvwyzé", k=5)) for _ in range(count)]


def make_prose(count: int, seed: object) -> str:
    """Generate text with ten words per line, each line ending in a full stop."""
    tokens = words(count, seed)
    return "\n".join(" ".join(tokens[i : i + 10]) + "." for i in range(0, count, 10))


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build a DataFrame from `(doc_id, text)` rows, optionally followed by language and source."""
    return spark.createDataFrame(
        [(*row, "en", "web")[:4] for row in rows], DOCUMENTS_SCHEMA
    ).coalesce(2)


def make_numbered_docs(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return documents(spark, list(enumerate(texts)))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns, all set to "mine", whose names collide with internal ones or need quoting."""
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in (*CONFLICTING_COLUMNS, "a.b"))
    )
