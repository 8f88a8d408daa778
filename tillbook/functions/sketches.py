"""Approximate distinct counts using HyperLogLog sketches, which are mergeable unlike exact counts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers: at most 16 kB per sketch, with a standard error of 0.8%.
SKETCH_BITS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate the column's distinct non-null values into a HyperLogLog sketch."""
    return F.expr(f"hll_sketch_agg({column}, {SKETCH_BITS})")


def estimate_distinct_count(sketch: Column) -> Column:
    """Estimate the distinct count from a sketch, returning 0 for a null sketch."""
    return F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0))
