"""From raw documents to a training mixture: clean, deduplicate, decontaminate, redact and mix.

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` is the input table directory.
A stage processes the full output of the previous stage and never truncates long texts. All stages
but the last preserve the input columns, regardless of name. Empty input produces empty output.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.columns import read_corpus_table
from tillbook.llm.decontamination import drop_contaminated
from tillbook.llm.mixing import mix_to_weights
from tillbook.llm.near_dedup import drop_near_duplicates
from tillbook.llm.quality import keep_good_documents
from tillbook.llm.recipe import training_mixture
from tillbook.llm.secrets import redact_secrets
from tillbook.session import build_session
from tillbook.sources.scratch import Scratch


def _update_char_counts(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines and drop rejected documents, including null and empty ones.

    Each row is evaluated on its text alone, so duplicate rows and null IDs get no special handling.
    """
    return _update_char_counts(keep_good_documents(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, the one with the smallest ID, per cluster of exact or near duplicates.

    Null and empty texts form one cluster. Null IDs sort last, and a hash of the text breaks ties.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the `benchmark` table anywhere in their text.

    Null and empty texts are kept. Rows with null or duplicate IDs are evaluated independently.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask the credentials in every document.

    All rows are kept, including duplicates. Null text stays null, and a null source is treated
    as a distinct owner.
    """
    return _update_char_counts(redact_secrets(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents to the target weights, returning one row per document and epoch.

    A null language or source forms its own group, and texts without words are never sampled.
    Duplicate rows are sampled together. Adds `epoch` and `n_tokens`, overwriting any existing
    columns with those names.
    """
    return mix_to_weights(docs, training_mixture())


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", mask_secrets),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result as Parquet to shared scratch storage."""
    scratch = Scratch(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.spill(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the training mixture")
    args = parser.parse_args()
    run(build_session(), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
