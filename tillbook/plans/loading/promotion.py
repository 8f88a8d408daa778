"""Promotion: atomically append the staged months that are missing from production.

The steps are quality gate, key check, write, row count reconciliation, publish and audit. Nothing
is visible to readers until publish, so a promotion that fails or is killed earlier can be rerun.
"""

import logging
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.errors import KeyViolation, LoadRejectedError
from tillbook.plans.loading.production import ProductionTable, closed_months
from tillbook.plans.months import filter_to_months, with_month
from tillbook.plans.quality import gate
from tillbook.session import run_concurrently
from tillbook.sources.schemas import SALE_KEY
from tillbook.sources.stored import Draft

log = logging.getLogger(__name__)

SUCCESS = "SUCCESS"
NO_OP = "NO_OP"


@dataclass(frozen=True)
class Promotion:
    """The result of one promotion. `pending` lists the new staged months, oldest first."""

    rows_before: int
    pending: tuple[date, ...] = ()
    eligible_rows: int = 0
    undated_rows: int = 0
    rows_inserted: int = 0
    failure: LoadRejectedError | None = None

    @property
    def rows_after(self) -> int:
        return self.rows_before + self.rows_inserted

    @property
    def status(self) -> str:
        """SUCCESS, NO_OP, GATE_FAILED, KEY_VIOLATION or AUDIT_FAILED."""
        if self.failure:
            return self.failure.status
        return SUCCESS if self.rows_inserted else NO_OP


def prepare_promotion(
    staged: DataFrame, production: ProductionTable
) -> tuple[Promotion, Draft | None]:
    """Validate staging and write its new months to an unpublished draft.

    The draft is None if validation fails or there are no new months.
    """
    before = production.snapshot()
    production_df = before.read()
    monthly_stats_df = (
        with_month(staged)
        .groupBy("MonthStart")
        .agg(
            F.expr("count(*) AS rows"),
            F.expr(f"count_if({SALE_KEY} IS NULL) AS keyless"),
            F.expr(f"min({SALE_KEY}) AS lowest"),
            F.expr(f"max({SALE_KEY}) AS highest"),
        )
    )
    gate_metrics, monthly_stats, rows_before = run_concurrently(
        production.spark,
        gate.compute_gate_metrics(staged).first,
        monthly_stats_df.collect,
        production_df.count,
    )
    excluded_months = {None, *closed_months(before)}
    new_months = [
        month for month in monthly_stats if month.MonthStart not in excluded_months
    ]
    result = Promotion(
        rows_before,
        pending=tuple(sorted(month.MonthStart for month in new_months)),
        eligible_rows=sum(month.rows for month in new_months),
        undated_rows=sum(
            month.rows for month in monthly_stats if month.MonthStart is None
        ),
    )
    pending_df = filter_to_months(staged, result.pending)
    try:
        gate.require_gate_passed(gate_metrics)
        if not new_months:
            return result, None
        log.info(
            "pending promotion: %s",
            ", ".join(f"{month:%Y-%m}" for month in result.pending),
        )
        if any(month.keyless for month in new_months):
            raise KeyViolation("a staged sale has no key")
        # Keys increase in arrival order, so a range filter lets the scan skip most of production.
        key_range = min(month.lowest for month in new_months), max(
            month.highest for month in new_months
        )
        gate.require_no_key_conflicts(
            pending_df, production_df.filter(F.col(SALE_KEY).between(*key_range))
        )
    except LoadRejectedError as failure:
        return replace(result, failure=failure), None
    return result, before.draft(pending_df)


def attempt_promotion(staged: DataFrame, production: ProductionTable) -> Promotion:
    """Run a promotion, recording a rejection or audit failure in the result instead of raising."""
    result, draft = prepare_promotion(staged, production)
    if draft is None:
        # An earlier run may have been killed between publishing and refreshing the views.
        production.snapshot().renew_views()
        return result
    with draft as after:
        gate.reconcile_counts(
            result.rows_before, result.eligible_rows, after.read().count()
        )
    result = replace(result, rows_inserted=result.eligible_rows)
    try:
        gate.audit_production(production.read())
    except LoadRejectedError as failure:
        return replace(result, failure=failure)
    return result


def promote(staged: DataFrame, production: ProductionTable) -> Promotion:
    """Promote the new staged months to production, raising on failure.

    `GateFailed`, `KeyViolation`, `CountMismatch` and `ConcurrentPublish`
    leave production unchanged. `AuditFailed` is raised after publishing, and the new months
    are not rolled back. Undated rows are counted but not loaded. The operation is idempotent.
    """
    result = attempt_promotion(staged, production)
    if result.failure:
        raise result.failure
    return result
