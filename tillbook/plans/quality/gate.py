"""The quality gate for sales entering production, and the post-load audit of production.

A batch passes if it is non-empty and has no null dimension keys or duplicate sale keys.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillbook.errors import AuditFailed, CountMismatch, GateFailed, KeyViolation
from tillbook.operators.keysets import bitmask_sql, key_block, build_key_bitmaps
from tillbook.sources.schemas import DIMENSION_KEYS, INVOICE_DATE, SALE_KEY

NULL_DIMENSION_KEY_SQL = " OR ".join(f"{key} IS NULL" for key in DIMENSION_KEYS)


def row_rejection_reason() -> Column:
    """Return the reason a row fails row-level validation, or null if it is valid."""
    return F.expr(f"""CASE WHEN {SALE_KEY} IS NULL THEN 'NULL_SALE_KEY'
                 WHEN {INVOICE_DATE} IS NULL THEN 'UNDATED'
                 WHEN {NULL_DIMENSION_KEY_SQL} THEN 'NULL_DIMENSION_KEY' END""")


def compute_gate_metrics(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute `Rows`, `NullDimensionRows`, `NullSaleKeys`, `RepeatedRows` and `Passed` in one scan.

    The audit runs this over all of production after every load, so it shuffles a bitmap per key
    block instead of individual keys. A block with more rows than set bits contains a duplicate.
    """
    blocks = sales.groupBy(*by, key_block(SALE_KEY)).agg(
        F.expr("count(*) AS Rows"),
        F.expr(f"count_if({NULL_DIMENSION_KEY_SQL}) AS NullDimensionRows"),
        F.expr(f"bit_or({bitmask_sql(SALE_KEY)}) AS Seen"),
    )
    metrics = blocks.groupBy(*by).agg(
        F.expr("coalesce(sum(Rows), 0) AS Rows"),
        F.expr("coalesce(sum(NullDimensionRows), 0) AS NullDimensionRows"),
        F.expr("coalesce(sum(if(Block IS NULL, Rows, 0)), 0) AS NullSaleKeys"),
        F.expr("coalesce(sum(Rows - bit_count(Seen)), 0) AS RepeatedRows"),
    )
    return metrics.selectExpr(
        "*", "Rows > 0 AND NullDimensionRows + RepeatedRows = 0 AS Passed"
    )


def format_gate_metrics(metrics: Row) -> str:
    """Format a `compute_gate_metrics` row for error messages."""
    return (
        f"{metrics.Rows} rows, of which {metrics.NullDimensionRows} lack a dimension key,"
        f" {metrics.NullSaleKeys} lack a sale key and {metrics.RepeatedRows} repeat one"
    )


def require_gate_passed(metrics: Row) -> None:
    """Raise `GateFailed` unless the `compute_gate_metrics` row for staging passes."""
    if not metrics.Passed:
        raise GateFailed(f"staging has {format_gate_metrics(metrics)}")


def require_no_key_conflicts(batch: DataFrame, production: DataFrame) -> None:
    """Raise `KeyViolation` if any of the batch's sale keys already exist in production."""
    bitmaps = build_key_bitmaps(SALE_KEY, Sent=batch, Held=production)
    if conflict_count := bitmaps.selectExpr("sum(bit_count(Sent & Held))").first()[0]:
        raise KeyViolation(
            f"production already has {conflict_count} of the staged sale keys"
        )


def audit_production(production: DataFrame) -> None:
    """Raise `AuditFailed` unless the full production table passes the quality gate."""
    metrics = compute_gate_metrics(production).first()
    if not metrics.Passed:
        raise AuditFailed(f"production has {format_gate_metrics(metrics)}")


def reconcile_counts(before: int, delta: int, after: int) -> None:
    """Raise `CountMismatch` unless the row count after a write equals `before + delta`."""
    if after != before + delta:
        raise CountMismatch(f"expected {before}{delta:+} rows but counted {after}")
