"""Tests for reading corpus tables."""

from pyspark.sql import functions as F

from tests.llm.corpus import make_numbered_docs
from tillbook.llm import columns


def test_repartitions_only_small_tables_with_few_files(spark, tmp_path, monkeypatch):
    parallelism = spark.sparkContext.defaultParallelism
    docs = make_numbered_docs(spark, [None, "", "same", "same"] * parallelism)
    docs.coalesce(1).write.parquet(str(tmp_path / "documents.parquet"))

    def count_nonempty_partitions():
        df = columns.read_corpus_table(spark, tmp_path, "documents")
        assert sorted(df.collect()) == docs.collect()
        return df.select(F.spark_partition_id()).distinct().count()

    assert count_nonempty_partitions() == parallelism
    monkeypatch.setattr(columns, "ROW_GROUP_BYTES", 1)
    assert count_nonempty_partitions() == 1
