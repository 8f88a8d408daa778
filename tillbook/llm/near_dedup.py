"""Near-duplicate clustering: Order MinHash generates candidates and banded alignment verifies them.

Exact duplicates collapse into one node, and nodes with a matching sketch band share a bucket. Texts
are fetched only for nodes that share at least one bucket, then aligned by `ClusterBuilder`.
"""

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.llm.arrays import make_list_array, slice_batches
from tillbook.llm.bitmaps import split_by_bloom_filter
from tillbook.llm.columns import null_to_empty, row_key, unpack_row, join_annotations
from tillbook.llm.linking import ClusterBuilder
from tillbook.llm.order_minhash import OrderMinHash
from tillbook.operators.joins import lookup, lookup_with_counts
from tillbook.operators.rows import union_by_name
from tillbook.sources.scratch import Scratch


def _compute_sketches(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text"):
            sequences = list(method.shingles(batch["text"]))
            sketches = method.sketches(sequences)
            bands = make_list_array(
                np.full(len(sketches), method.bands), sketches.ravel()
            )
            content_hashes = [
                blake2b(shingles, digest_size=16).digest() for shingles in sequences
            ]
            yield pa.record_batch(
                {"key": batch["key"], "content": content_hashes, "bands": bands}
            )

    return texts.mapInArrow(
        sketch_batches,
        "key struct<doc_id: long, digest: long>, content binary, bands array<long>",
    )


def _find_candidates(nodes: DataFrame, scratch: Scratch) -> DataFrame:
    """Return each colliding `node` with its `key`, shared `buckets` and their total size (`degree`)."""
    memberships = nodes.selectExpr("node", "explode(bands) AS bucket")
    shared_buckets = scratch.spill(
        memberships.groupBy("bucket").count().filter("count > 1")
    )
    collisions = lookup_with_counts(
        memberships, shared_buckets, "bucket", "node"
    ).filter("count > 1")
    return (
        union_by_name([collisions, nodes.select("node", "key")])
        .groupBy("node")
        .agg(
            F.max("key").alias("key"),
            F.collect_list("bucket").alias("buckets"),
            F.sum("count").alias("degree"),
        )
        .filter("degree > 0")
    )


def _cluster_nodes(
    texts: DataFrame, nodes: DataFrame, method: OrderMinHash, scratch: Scratch
) -> DataFrame:
    """Return the nodes that have exact or near duplicates, with their cluster id in `class`."""
    candidates = scratch.spill(_find_candidates(nodes, scratch))
    prefiltered, _ = split_by_bloom_filter(
        texts, F.xxhash64("key"), candidates.select(F.xxhash64("key"))
    )
    candidate_texts = prefiltered.join(candidates, "key").dropDuplicates(["key"])
    candidate_texts = scratch.spill(candidate_texts.select("node", "text"))
    return (
        nodes.join(
            ClusterBuilder(candidate_texts, method, scratch).classes(candidates),
            "node",
            "left",
        )
        .filter("component IS NOT NULL OR copies > 1")
        .selectExpr("content", "key", "copies", "coalesce(component, node) AS class")
    )


def _assign_clusters(docs: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return each row's `key` with its cluster's canonical key (`keeper`) and `size`."""
    scratch = Scratch(docs.sparkSession)
    texts = docs.select(
        row_key().alias("key"), F.make_valid_utf8(null_to_empty("text")).alias("text")
    )
    sketches = scratch.spill(_compute_sketches(texts, method))
    min_key = F.min(F.struct(F.isnull("key.doc_id"), "key"))["key"]
    with Scratch(docs.sparkSession) as temp_scratch:
        deduplicated = sketches.groupBy("content").agg(
            min_key.alias("key"),
            F.count("*").alias("copies"),
            F.first("bands").alias("bands"),
        )
        nodes = temp_scratch.spill(
            deduplicated.withColumn("node", F.monotonically_increasing_id())
        )
        clustered = temp_scratch.spill(
            _cluster_nodes(texts, nodes, method, temp_scratch)
        )
        canonical_keys = clustered.groupBy("class").agg(
            min_key.alias("keeper"), F.sum("copies").alias("count")
        )
        assignments = lookup_with_counts(
            clustered, temp_scratch.spill(canonical_keys), "class", "content"
        )
        assignments = scratch.spill(assignments.select("content", "keeper", "count"))
    return lookup(sketches, assignments, "content", "key").selectExpr(
        "key", "coalesce(keeper, key) AS keeper", "coalesce(count, 1) AS size"
    )


def find_near_duplicate_clusters(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return each row's `doc_id`, cluster (`class_id`, `class_size` in rows) and `kept` flag.

    A cluster is a connected component of near duplicates. The document with the smallest id is
    kept and provides the cluster id. Texts are compared in full, ignoring case and whitespace type.
    Null and empty texts form one cluster, and texts shorter than a shingle match only exact
    duplicates. Null ids sort last, and ties on id are broken by the lowest text hash. Duplicate
    rows get identical results. Other columns are ignored, and empty input returns no rows.
    """
    return _assign_clusters(docs, method).selectExpr(
        "key.doc_id",
        "keeper.doc_id AS class_id",
        "size AS class_size",
        "key = keeper AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Keep one unchanged row per cluster, as defined by `find_near_duplicate_clusters`.

    The canonical row is returned once even if it is duplicated in the input.
    """
    duplicate_flags = Scratch(docs.sparkSession).spill(
        _assign_clusters(docs, method)
        .filter("size > 1")
        .groupBy("key", F.expr("key = keeper AS kept"))
        .count()
        .filter("NOT kept OR count > 1")
    )
    annotated = join_annotations(docs, duplicate_flags)
    deduplicated = annotated.filter("kept IS NULL")
    if not duplicate_flags.filter("kept").isEmpty():
        deduplicated = deduplicated.select("row").union(
            annotated.filter("kept").groupBy("key").agg(F.first("row")).drop("key")
        )
    return unpack_row(deduplicated)
