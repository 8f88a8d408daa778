"""Detect drift between the source and the months already loaded into production."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.functions.money import total
from tillbook.operators.keysets import split_by_key_ranges
from tillbook.plans.months import filter_to_months, with_month
from tillbook.sources.schemas import REVENUE, SALE_COLUMNS, SALE_KEY
from tillbook.sources.scratch import Scratch

FINGERPRINT_COLUMNS = ("PrintHigh", "PrintLow")
# Sales are compared in ranges of 2 ** KEY_RANGE_BITS consecutive keys before any row-level diff.
KEY_RANGE_BITS = 3


def with_fingerprint(sales: DataFrame) -> DataFrame:
    """Add a 128-bit hash of all sale columns and their null mask, as two 64-bit columns."""
    null_mask = " + ".join(
        f"if({name} IS NULL, {1 << position}, 0)"
        for position, name in enumerate(SALE_COLUMNS)
    )
    hash_args = ", ".join([null_mask, *SALE_COLUMNS])
    hash_exprs = (
        f"xxhash64({seed}, {hash_args}) AS {alias}"
        for seed, alias in enumerate(FINGERPRINT_COLUMNS)
    )
    return sales.selectExpr("*", *hash_exprs)


def _union_fingerprinted_tiers(
    source: DataFrame, production: DataFrame, months: Collection[date]
) -> DataFrame:
    tagged_source = source.selectExpr(*SALE_COLUMNS, "true AS InSource")
    combined = tagged_source.union(production.selectExpr(*SALE_COLUMNS, "false"))
    return with_fingerprint(with_month(filter_to_months(combined, months)))


def _find_mismatched_groups(combined: DataFrame, group: Column) -> DataFrame:
    """Return the values of `group` whose rows differ between source and production.

    A group matches if its row counts are equal and all its row fingerprints XOR to zero.
    Production rows are distinct, so duplicates in the source cannot cancel out undetected.
    """
    checksums = [
        "sum(if(InSource, 1, -1))",
        *(f"bit_xor({name})" for name in FINGERPRINT_COLUMNS),
    ]
    differs = F.expr(" OR ".join(f"{checksum} != 0" for checksum in checksums))
    return (
        combined.groupBy(group)
        .agg(differs.alias("Differs"))
        .filter("Differs")
        .drop("Differs")
    )


def find_drifted_months(
    source: DataFrame, production: DataFrame, months: Collection[date]
) -> list[date]:
    """Return the `months` in which the tiers differ, oldest first. Only aggregates are shuffled."""
    drifted = _find_mismatched_groups(
        _union_fingerprinted_tiers(source, production, months), F.col("MonthStart")
    )
    return sorted(month for (month,) in drifted.collect())


def find_drifted_key_ranges(
    source: DataFrame, production: DataFrame, months: Collection[date]
) -> DataFrame:
    """Return the key ranges where the tiers differ in `months`, as input for `split_by_key_ranges`."""
    key_range = F.shiftright(SALE_KEY, KEY_RANGE_BITS).alias("Run")
    return _find_mismatched_groups(
        _union_fingerprinted_tiers(source, production, months), key_range
    ).dropna()


def reconcile_by_month(source: DataFrame, production: DataFrame) -> DataFrame:
    """Compare monthly row counts, revenue and profit between source and production."""

    def aggregate_by_month(sales: DataFrame, prefix: str) -> DataFrame:
        return (
            with_month(sales)
            .groupBy(F.col("MonthStart").alias(f"{prefix}Month"))
            .agg(
                F.count("*").alias(f"{prefix}Rows"),
                total(REVENUE).alias(f"{prefix}Revenue"),
                total("profit").alias(f"{prefix}Profit"),
            )
        )

    joined = aggregate_by_month(source, "Source").join(
        aggregate_by_month(production, "Prod"),
        F.expr("SourceMonth <=> ProdMonth"),
        "full",
    )
    metrics = ("Rows", "Revenue", "Profit")
    match_sql = " AND ".join(f"Source{metric} = Prod{metric}" for metric in metrics)
    return joined.selectExpr(
        "coalesce(SourceMonth, ProdMonth) AS MonthStart",
        *(
            f"coalesce({prefix}{metric}, 0) AS {prefix}{metric}"
            for metric in metrics
            for prefix in ("Source", "Prod")
        ),
        f"""CASE WHEN ProdRows IS NULL THEN 'NOT_LOADED'
                 WHEN SourceRows IS NULL THEN 'NOT_IN_SOURCE'
                 WHEN {match_sql} THEN 'MATCH' ELSE 'MISMATCH' END AS Status""",
    )


def find_changed_sales(
    source: DataFrame, production: DataFrame, months: Collection[date]
) -> DataFrame:
    """Return the sales in `months` that are late-arriving (LATE), CHANGED or DELETED in the source.

    Only rows in drifted key ranges are shuffled, and only their key, month, revenue and
    fingerprint. The tiers are unioned and aggregated instead of joined, so even a heavily
    duplicated row is shuffled only once per task.
    """
    drifted = find_drifted_months(source, production, months)
    key_ranges = Scratch(source.sparkSession).spill(
        find_drifted_key_ranges(source, production, drifted)
    )
    candidates, _ = split_by_key_ranges(
        _union_fingerprinted_tiers(source, production, drifted),
        SALE_KEY,
        key_ranges,
        KEY_RANGE_BITS,
    )
    versions = (
        candidates.filter(F.isnotnull(SALE_KEY))
        .groupBy("MonthStart", SALE_KEY, REVENUE, *FINGERPRINT_COLUMNS)
        .agg(
            F.expr("count_if(InSource) AS SourceCopies"),
            F.expr("count_if(NOT InSource) AS ProdCopies"),
        )
    )
    revenue_delta = (
        f"if(ProdCopies = 0, {REVENUE}, if(SourceCopies = 0, -{REVENUE}, NULL))"
    )
    sales = versions.groupBy("MonthStart", F.col(SALE_KEY).alias("SaleKey")).agg(
        F.expr("count_if(SourceCopies > 0) AS SourceVersions"),
        F.expr("bool_or(ProdCopies > 0) AS Loaded"),
        F.expr("bool_or(SourceCopies = 0 OR ProdCopies = 0) AS Differs"),
        total(revenue_delta).alias("RevenueDifference"),
    )
    return sales.filter("Differs").selectExpr(
        "MonthStart",
        "SaleKey",
        """CASE WHEN NOT Loaded THEN 'LATE' WHEN SourceVersions = 0 THEN 'DELETED'
                ELSE 'CHANGED' END AS Change""",
        "SourceVersions",
        "RevenueDifference",
    )
