"""Sample a corpus to target weights by allocating a token budget hierarchically.

Each node splits its budget among its children by weight. A child's shortfall is redistributed to
its siblings first, and only the remainder goes to the siblings of their parent. Each leaf then
fills its quota from consecutive epochs, each a seeded shuffle of its documents.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillbook.llm.columns import row_key, unpack_row, word_count
from tillbook.operators.joins import lookup
from tillbook.sources.scratch import Scratch

# Prefix lengths for the radix search for each leaf's cutoff among the 63-bit shuffle ranks. A step
# sorts 256 totals per leaf, and the last sorts a few thousand documents even if the leaf has 10^11.
RANK_BITS = (8, 16, 24, 63)


@dataclass(frozen=True)
class Level:
    """One level of the mixture tree: its grouping column and the relative weights of siblings."""

    node: Column | str
    weights: Mapping[str, float] = field(default_factory=dict)
    # Applies to null and unlisted names. A weight of 0 excludes the whole branch.
    default_weight: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= w < float("inf") for w in (self.default_weight, *self.weights.values())
        ):
            raise ValueError("weights must be finite and not negative")

    def name(self) -> Column:
        return (F.col(self.node) if isinstance(self.node, str) else self.node).cast(
            "string"
        )

    def weight_of(self, name: Column) -> Column:
        return lookup_or_default(name, self.weights, self.default_weight).cast("double")


@dataclass(frozen=True)
class Mixture:
    """Sampling configuration: the tree levels, from root to leaf, and the token budget."""

    levels: Sequence[Level]
    # Fraction of the corpus's tokens to use as the budget when `budget_tokens` is not set.
    budget_share: float = 1.0
    budget_tokens: int | None = None
    max_epochs: int = 2
    seed: int = 0
    # Name of the token count column. Defaults to the word count of `text`.
    tokens: str | None = None

    def path(self) -> Column:
        return F.array(*(level.name() for level in self.levels))

    def token_count(self) -> Column:
        num_tokens = (
            F.col(self.tokens).cast("long") if self.tokens else word_count("text")
        )
        return F.greatest(num_tokens, F.lit(0))


def lookup_or_default(
    key: Column, mapping: Mapping[str, object], default: object
) -> Column:
    """Look up `key` in `mapping`, falling back to `default`."""
    pairs = [F.lit(item) for pair in mapping.items() for item in pair]
    return (
        F.coalesce(F.create_map(*pairs)[key], F.lit(default))
        if pairs
        else F.lit(default)
    )


def _allocate_parent_budget(children: DataFrame) -> DataFrame:
    """Split each `parent`'s `budget` by `weight` into integer quotas capped at `capacity`.

    Uses water-filling: each child gets its weight times a common rate, up to its capacity. With
    children sorted by capacity / weight, that rate is the maximum ratio of remaining budget to
    remaining weight.
    """
    parent_window = Window.partitionBy("parent")
    saturation_window = parent_window.orderBy(
        F.col("capacity") / F.col("weight"), "path"
    )
    preceding_window = saturation_window.rowsBetween(Window.unboundedPreceding, -1)

    def sum_preceding(column: str) -> Column:
        return F.coalesce(F.sum(column).over(preceding_window), F.lit(0))

    weight = F.col("weight")
    fraction = F.col("fraction")
    remaining_weight = F.greatest(
        F.sum(weight).over(parent_window) - sum_preceding("weight"), weight
    )
    carry = F.round(sum_preceding("fraction") + fraction) - F.round(
        sum_preceding("fraction")
    )
    return (
        children.withColumn(
            "rate", (F.col("budget") - sum_preceding("capacity")) / remaining_weight
        )
        .withColumn(
            "exact", F.least("capacity", weight * F.max("rate").over(parent_window))
        )
        .withColumn("fraction", F.col("exact") - F.floor("exact"))
        .select("path", (F.floor("exact") + carry.cast("long")).alias("quota"))
    )


def _compute_leaf_quotas(
    token_counts: DataFrame, mixture: Mixture, scratch: Scratch
) -> DataFrame:
    path = F.col("path")
    weights = [
        level.weight_of(path[depth]) for depth, level in enumerate(mixture.levels)
    ]
    leaves = scratch.spill(
        token_counts.groupBy("path").agg(
            F.count("*").alias("documents"), F.sum("tokens").alias("tokens")
        )
    )
    budget = mixture.budget_tokens
    if budget is None:
        budget = round(
            mixture.budget_share * (leaves.agg(F.sum("tokens")).first()[0] or 0)
        )
    eligible_leaves = leaves.filter(
        (F.array_min(F.array(*weights)) > 0) & (F.col("tokens") > 0)
    )
    quotas = None
    for depth, weight in enumerate(weights):
        nodes = (
            eligible_leaves.groupBy(F.slice(path, 1, depth + 1).alias("path"))
            .agg((F.sum("tokens") * mixture.max_epochs).alias("capacity"))
            .withColumns({"parent": F.slice(path, 1, depth), "weight": weight})
        )
        if quotas is None:
            quotas = _allocate_parent_budget(nodes.withColumn("budget", F.lit(budget)))
        else:
            quotas = _allocate_parent_budget(
                nodes.join(quotas.toDF("parent", "budget"), "parent")
            )
    return leaves.join(quotas, "path", "left").fillna(0, "quota")


def _with_token_counts(docs: DataFrame, mixture: Mixture) -> DataFrame:
    return docs.select(
        F.struct("*").alias("row"),
        mixture.path().alias("path"),
        F.xxhash64(row_key()).alias("identity"),
        mixture.token_count().alias("tokens"),
    )


def plan_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return one row per leaf with its `path`, `documents` and `tokens` counts, and token `quota`.

    The quotas sum to the budget, or to the total capacity under `max_epochs` if that is smaller.
    """
    return _compute_leaf_quotas(
        _with_token_counts(docs, mixture), mixture, Scratch(docs.sparkSession)
    )


def _find_rank_cutoffs(
    ranked: DataFrame, token_targets: DataFrame, scratch: Scratch
) -> DataFrame:
    """Find the `last_rank` at which each leaf's cumulative token count reaches `needed`."""
    cutoffs = token_targets.withColumn("prefix", F.lit(0))
    resolved_bits = 0
    for bits in RANK_BITS:
        prefix_window = Window.partitionBy("path").orderBy("prefix")
        cutoffs = scratch.spill(
            lookup(ranked, cutoffs, "path", "rank")
            .filter(
                F.shiftright("rank", RANK_BITS[-1] - resolved_bits) == F.col("prefix")
            )
            .groupBy(
                "path",
                "needed",
                F.shiftright("rank", RANK_BITS[-1] - bits).alias("prefix"),
            )
            .agg(F.sum("tokens").alias("tokens"))
            .withColumn("before", F.sum("tokens").over(prefix_window) - F.col("tokens"))
            .filter("before < needed AND needed <= before + tokens")
            .selectExpr("path", "needed - before AS needed", "prefix")
        )
        resolved_bits = bits
    return cutoffs.selectExpr("path", "prefix AS last_rank")


def mix_to_weights(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Return one row per sampled document and `epoch`, with the document's `n_tokens`.

    A leaf's last epoch ends with the document that reaches its quota, so texts are never truncated.
    Sampling depends on the seed, ids and texts, not on partitioning. Rows with the same id and text
    have the same rank and are sampled together. Null is a valid node name. Documents with no
    tokens, such as null and empty texts, are never sampled. The added columns overwrite input
    columns of the same name. Empty input returns no rows.
    """
    scratch = Scratch(docs.sparkSession)
    rows = _with_token_counts(docs, mixture)
    token_counts = scratch.spill(rows.drop("row"))
    leaves = scratch.spill(
        _compute_leaf_quotas(token_counts, mixture, scratch)
        .filter("quota > 0")
        .selectExpr(
            "path", "quota DIV tokens AS whole_epochs", "quota % tokens AS needed"
        )
    )
    rank = F.shiftrightunsigned(
        F.xxhash64(F.lit(mixture.seed), "whole_epochs", "identity"), 1
    )
    ranked = lookup(token_counts, leaves, "path", "identity").select(
        "path", "tokens", rank.alias("rank")
    )
    cutoffs = _find_rank_cutoffs(ranked, leaves.select("path", "needed"), scratch)
    plan = scratch.spill(leaves.join(cutoffs, "path", "left"))
    num_epochs = F.col("whole_epochs") + F.when(
        rank <= F.col("last_rank"), 1
    ).otherwise(0)
    sampled = (
        lookup(rows, plan, "path", "identity", census=token_counts)
        .filter(num_epochs > 0)
        .select(
            "row",
            "tokens",
            F.sequence(F.lit(0), num_epochs.cast("int") - 1).alias("epochs"),
        )
        .withColumn("epoch", F.explode(F.when(F.col("tokens") > 0, F.col("epochs"))))
    )
    return unpack_row(sampled, n_tokens=F.col("tokens"), epoch=F.col("epoch"))
