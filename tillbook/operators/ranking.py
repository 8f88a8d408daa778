"""Ranking and top-N operators that avoid sorting an entire group in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Values are ranked in log-scale buckets about 0.1% wide; fewer than 80,000 cover decimal(18,2).
BUCKETS_PER_LOG_UNIT = 1024
# Tied rows are salted into this many buckets to avoid skew from very large ties.
TIE_SALT_BUCKETS = 256


def rank_sql(
    relation: str, group_cols: Sequence[str], id_col: str, metric: str, rank_col: str
) -> str:
    """Build the `rank_within` SQL for a named relation, suitable for a view definition."""
    group = "".join(f"{column}, " for column in group_cols)
    partition_clause = f"PARTITION BY {', '.join(group_cols)}" if group_cols else ""

    def group_join_sql(left: str, right: str) -> str:
        return "".join(
            f"{left}.{column} <=> {right}.{column} AND " for column in group_cols
        )

    return f"""
        WITH _ties AS (
            SELECT {group}{metric} AS _value, pmod(hash({id_col}), {TIE_SALT_BUCKETS}) AS _share,
                   floor(sign({metric}) * log1p(abs({metric})) * {BUCKETS_PER_LOG_UNIT}) AS _band,
                   count(*) AS _members
            FROM {relation} GROUP BY ALL
        ), _in_band AS (
            SELECT *, sum(_members) OVER (PARTITION BY {group}_band ORDER BY _value DESC)
                    - sum(_members) OVER (PARTITION BY {group}_band ORDER BY _value DESC
                                          RANGE BETWEEN CURRENT ROW AND CURRENT ROW) AS _ahead
            FROM _ties
        ), _bands AS (
            SELECT {group}_band,
                   sum(sum(_members)) OVER ({partition_clause} ORDER BY _band DESC NULLS LAST)
                   - sum(_members) AS _ahead
            FROM _ties GROUP BY {group}_band
        ), _ranks AS (
            SELECT t.*, 1 + b._ahead + t._ahead AS _rank
            FROM _in_band t JOIN _bands b ON {group_join_sql("t", "b")}t._band <=> b._band
        )
        SELECT m.*, r._rank AS {rank_col}
        FROM {relation} m JOIN _ranks r ON {group_join_sql("m", "r")}m.{metric} <=> r._value
         AND pmod(hash(m.{id_col}), {TIE_SALT_BUCKETS}) <=> r._share
    """


def rank_within(
    df: DataFrame, group_cols: Sequence[str], id_col: str, metric: str, rank_col: str
) -> DataFrame:
    """Add `rank_col`, ranking each group by `metric` descending, nulls last, with ties as 1, 1, 3.

    A rank is one plus the rows in higher value buckets (a running sum over a bounded list of
    bucket sizes) plus the higher-valued rows in the same bucket. No task processes more than one
    bucket's distinct values. `df` is read twice; `materialize` it first if that is expensive.
    """
    return df.sparkSession.sql(
        rank_sql("{rows}", group_cols, id_col, metric, rank_col), rows=df
    )


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], id_col: str, metric: str, n: int
) -> DataFrame:
    """Return the top `n` rows per group by `metric`, numbered by `Position`.

    Ties are broken by ascending `id_col`. Spark applies the limit before the shuffle, so each task
    emits only its local top rows. Without groups, the window runs over just the remaining `n` rows.
    """
    sort_cols = [F.desc(metric), F.asc(id_col)]
    if not group_cols:
        df = df.orderBy(*sort_cols).limit(n)
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*sort_cols))
    return df.withColumn("Position", position).filter(F.col("Position") <= n)
