"""Cluster near duplicates from candidate buckets without all-pairs comparison within a bucket.

The result is the same as aligning all pairs in every bucket:

1. Align each text with the most frequent leader (highest-degree member) of its buckets. This
   resolves nearly all texts.
2. In buckets that still span multiple clusters, prune texts that share too few shingles with other
   clusters. This stops a common passage from causing all texts that contain it to be compared.
3. Select a few of the remaining texts as pivots. Align each pivot with the members of other
   clusters that pass the shingle signature filter, then remove it from the bucket.

Steps 2 and 3 repeat until every bucket contains a single cluster.
"""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from tillbook.llm.arrays import (
    make_list_array,
    mark_run_starts,
    get_runs,
    slice_batches,
    expand_indices,
)
from tillbook.llm.blocks import (
    BLOCK_BYTES,
    MAX_BLOCKS,
    pack_by_key,
    repeat_per_element,
    flatten_list_columns,
)
from tillbook.llm.components import connected_components
from tillbook.llm.order_minhash import OrderMinHash, label_occurrences
from tillbook.operators.joins import lookup, lookup_with_counts
from tillbook.sources.scratch import Scratch

# A few pivots per bucket merge most clusters. Later passes use Spark's map-side top-k limit.
FIRST_PIVOTS = 16
MAX_PIVOTS = 512
MULTIPLE_CLUSTERS = -1
SIGNATURE_WORDS = 16
SHINGLE_REQUESTS_DDL = (
    "shard long, shingles array<long>, classes array<long>, sender long"
)


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Align each `(a, b)` pair and flag whether it is `similar`. Only `a` may be skewed."""

    def align_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(slice_batches(batches, "text_a"), "text_b"):
            sequences = method.shingles(batch["text_a"]), method.shingles(
                batch["text_b"]
            )
            is_similar = pa.array(map(method.similar, *sequences), pa.bool_())
            yield batch.select(["a", "b"]).append_column("similar", is_similar)

    with_text_b = pairs.join(texts.toDF("b", "text_b"), "b")
    with_texts = lookup(with_text_b, texts.toDF("a", "text_a"), "a", "b", census=pairs)
    return with_texts.mapInArrow(align_batches, "a long, b long, similar boolean")


def _map_shingles_to_clusters(
    shingles: np.ndarray, classes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Map each distinct shingle to its cluster, or to `MULTIPLE_CLUSTERS` if it is in several."""
    order = np.argsort(shingles)
    run_starts, _ = get_runs(mark_run_starts(shingles[order]))
    min_ids, max_ids = (
        ufunc.reduceat(classes[order], run_starts) for ufunc in (np.minimum, np.maximum)
    )
    return shingles[order[run_starts]], np.where(
        min_ids == max_ids, min_ids, MULTIPLE_CLUSTERS
    )


def _count_shared_shingles(
    texts: DataFrame, method: OrderMinHash, num_shards: int
) -> DataFrame:
    """Replace `text` with its shingle count (`size`) and the count `shared` with other clusters.

    Each shared shingle also flips one bit of the text's `signature`, so the Hamming distance
    between two signatures is a lower bound on the number of shingles in which the texts differ.

    Shingles are deduplicated within each block before lookup, so common ones do not cause skew.
    """

    def get_labelled_shingles(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        sequences = list(
            map(label_occurrences, method.shingles(rows["text"].combine_chunks()))
        )
        return np.concatenate(sequences).view(np.int64), np.fromiter(
            map(len, sequences), np.int64
        )

    def build_requests(block_key: tuple, rows: pa.Table) -> pa.Table:
        shingles, sizes = get_labelled_shingles(rows)
        shingles, cluster_ids = _map_shingles_to_clusters(
            shingles, np.repeat(rows["component"].to_numpy(), sizes)
        )
        packed = pack_by_key(
            "shard", shingles % num_shards, shingles=shingles, classes=cluster_ids
        )
        return packed.append_column("sender", pa.repeat(block_key[0], len(packed)))

    def build_responses(requests: pa.Table) -> pa.Table:
        shingles, cluster_ids = flatten_list_columns(requests, "shingles", "classes")
        unique_shingles, shingle_clusters = _map_shingles_to_clusters(
            shingles, cluster_ids
        )
        is_shared = np.isin(
            shingles, unique_shingles[shingle_clusters == MULTIPLE_CLUSTERS]
        )
        senders = repeat_per_element(requests, "sender", "shingles")
        return pack_by_key("receiver", senders[is_shared], shingles=shingles[is_shared])

    def compute_metrics(rows: pa.Table, responses: pa.Table) -> pa.Table:
        shingles, sizes = get_labelled_shingles(rows)
        is_shared = np.isin(shingles, *flatten_list_columns(responses, "shingles"))
        text_idx = expand_indices(sizes)[0][is_shared]
        shingles = shingles[is_shared]
        signatures = np.zeros((len(sizes), SIGNATURE_WORDS), np.int64)
        np.bitwise_xor.at(
            signatures,
            (text_idx, (shingles >> 6) % SIGNATURE_WORDS),
            1 << (shingles & 63),
        )
        metrics = {
            "size": sizes,
            "shared": np.bincount(text_idx, minlength=len(sizes)),
            "signature": make_list_array(
                np.full(len(sizes), SIGNATURE_WORDS), signatures.ravel()
            ),
        }
        return pa.table(
            {name: rows[name] for name in ("node", "component", "places")} | metrics
        )

    with_block = texts.withColumn(
        "block", F.pmod(F.xxhash64("node"), F.lit(num_shards))
    )
    blocks = with_block.repartition("block").groupBy("block")
    responses = (
        blocks.applyInArrow(build_requests, SHINGLE_REQUESTS_DDL)
        .groupBy("shard")
        .applyInArrow(build_responses, "receiver long, shingles array<long>")
    )
    output_schema = texts.drop("text").schema.add("size", "long").add("shared", "long")
    output_schema.add("signature", ArrayType(LongType()))
    return blocks.cogroup(responses.groupBy("receiver")).applyInArrow(
        compute_metrics, output_schema
    )


class ClusterBuilder:
    """Clusters `(node, text)` rows, spilling intermediate results to `scratch`."""

    def __init__(self, texts: DataFrame, method: OrderMinHash, scratch: Scratch):
        self.texts = texts
        self.method = method
        self.scratch = scratch

    def classes(self, members: DataFrame) -> DataFrame:
        """Return the `component` of each linked `node`, given its `buckets` and `degree`."""
        spill = self.scratch.spill
        pivot_limit = FIRST_PIVOTS
        edges = spill(self._links(self._likeliest_pairs(members)))
        clusters = connected_components(edges, self.scratch)
        while (unresolved := self._undecided(members, clusters)) is not None:
            pivot_matches = spill(
                self._face_pivots(self._possible(unresolved), pivot_limit)
            )
            partners = F.array_distinct(F.flatten(F.collect_list("partners")))
            pairs = spill(
                pivot_matches.groupBy("node").agg(F.explode(partners)).toDF("b", "a")
            )
            if not pairs.isEmpty():
                edges = spill(clusters.toDF("a", "b").union(self._links(pairs)))
                clusters = connected_components(edges, self.scratch)
            members = pivot_matches.filter("stays").selectExpr(
                "node", "array(bucket) AS buckets"
            )
            pivot_limit = MAX_PIVOTS
        return clusters

    def _links(self, pairs: DataFrame) -> DataFrame:
        return (
            _verify_pairs(pairs, self.texts, self.method)
            .filter("similar")
            .select("a", "b")
        )

    def _likeliest_pairs(self, members: DataFrame) -> DataFrame:
        memberships = members.selectExpr("node", "degree", "explode(buckets) AS bucket")
        leaders = memberships.groupBy("bucket").agg(
            F.expr("max(struct(degree, node)).node AS leader"),
            F.count("*").alias("count"),
        )
        with_leader = lookup_with_counts(
            memberships.drop("degree"), self.scratch.spill(leaders), "bucket", "node"
        )
        non_leaders = with_leader.filter("node != leader").groupBy(
            F.col("node").alias("b")
        )
        return self.scratch.spill(non_leaders.agg(F.mode("leader").alias("a")))

    def _undecided(self, members: DataFrame, classes: DataFrame) -> DataFrame | None:
        """List each node's multi-cluster buckets, with their largest cluster, in `places`.

        Return None if no bucket spans multiple clusters.
        """
        if members.isEmpty():
            return None
        memberships = self.scratch.spill(
            members.join(classes, "node", "left").selectExpr(
                "node",
                "coalesce(component, node) AS component",
                "explode(buckets) AS bucket",
            )
        )
        mixed_buckets = self.scratch.spill(
            memberships.groupBy("bucket", "component")
            .count()
            .groupBy("bucket")
            .agg(
                F.expr("max(struct(count, component)) AS top"),
                F.sum("count").alias("count"),
            )
            .filter("top.count < count")
            .selectExpr("bucket", "count", "top.component AS largest")
        )
        if mixed_buckets.isEmpty():
            return None
        return (
            lookup_with_counts(memberships, mixed_buckets, "bucket", "node")
            .filter("largest IS NOT NULL")
            .groupBy("node")
            .agg(
                F.first("component").alias("component"),
                F.collect_list(F.struct("bucket", "largest")).alias("places"),
            )
        )

    def _possible(self, unresolved: DataFrame) -> DataFrame:
        """Return the bucket memberships of nodes that share enough shingles to have a match."""
        texts = self.scratch.spill(unresolved.join(self.texts, "node"))
        total_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0]
        return self.scratch.spill(
            _count_shared_shingles(
                texts, self.method, min(ceil(total_bytes / BLOCK_BYTES), MAX_BLOCKS)
            )
            .withColumn("needed", F.col("size") * self.method.similarity - 1e-6)
            .filter("shared >= needed")
            .selectExpr(
                "node", "component", "needed", "shared", "signature", "inline(places)"
            )
        )

    def _face_pivots(self, memberships: DataFrame, pivot_limit: int) -> DataFrame:
        """Find the pivots to align each bucket member with, and whether it `stays` unresolved.

        The largest cluster needs no pivots: once all other clusters are removed from the bucket,
        there is nothing left to compare.
        """
        overlap_window = Window.partitionBy("bucket").orderBy(
            F.expr("needed / shared"), "node"
        )
        pivot = F.struct("node", "component", "needed", "shared", "signature")
        pivots = (
            memberships.filter("component != largest")
            .withColumn("turn", F.row_number().over(overlap_window))
            .filter(F.col("turn") <= pivot_limit)
            .groupBy("bucket")
            .agg(F.collect_list(pivot).alias("pivots"))
        )
        hamming_sql = " + ".join(
            f"bit_count(signature[{i}] ^ other.signature[{i}])"
            for i in range(SIGNATURE_WORDS)
        )
        return (
            lookup(memberships, self.scratch.spill(pivots), "bucket", "node")
            .filter("pivots IS NOT NULL")
            .withColumn("is_pivot", F.expr("array_contains(pivots.node, node)"))
            .selectExpr(
                "bucket",
                "node",
                f"NOT is_pivot AND size(pivots) = {pivot_limit} AS stays",
                f"""filter(pivots, other -> other.component != component
                    AND (NOT is_pivot OR other.node < node)
                    AND least(shared, other.shared) >= greatest(needed, other.needed)
                    AND shared + other.shared - ({hamming_sql}) >= 2 * greatest(needed, other.needed)
                ).node AS partners""",
            )
        )
