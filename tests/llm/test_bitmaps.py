"""Tests that the Bloom filter has no false negatives and gives equal results in SQL and NumPy."""

import numpy as np
from pyspark.sql import functions as F

from tillbook.llm import bitmaps


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    monkeypatch.setattr(bitmaps, "WORD_BITS", 8)
    df = spark.range(20_000).select("id", F.xxhash64("id").alias("hash"))
    members_df = df.filter("id < 1000").select("hash")
    candidates_df, rejected_df = bitmaps.split_by_bloom_filter(
        df, F.col("hash"), members_df
    )
    candidate_ids = sorted(row.id for row in candidates_df.collect())
    assert (
        candidate_ids[:1000] == list(range(1000)) and 1000 < len(candidate_ids) < 1400
    )
    assert rejected_df.count() == 20_000 - len(candidate_ids)

    hashes = df.toArrow()["hash"].to_numpy().view(np.uint64)
    assert (
        list(
            bitmaps.probe_bloom_filter(
                bitmaps.broadcast_bloom_filter(members_df).value, hashes
            )
        )
        == candidate_ids
    )
