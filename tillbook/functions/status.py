"""Status labels for health checks and target cards."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def pass_fail(condition: str) -> Column:
    """Return PASS if the SQL condition is true, and FAIL if it is false or null."""
    return F.expr(f"CASE WHEN {condition} THEN 'PASS' ELSE 'FAIL' END")


def attainment_status(actual: str = "Revenue", target: str = "Target") -> Column:
    """Return green at or above target, red below it, and null if either value is null."""
    return F.expr(
        f"CASE WHEN {actual} >= {target} THEN 'green' WHEN {actual} < {target} THEN 'red' END"
    )
