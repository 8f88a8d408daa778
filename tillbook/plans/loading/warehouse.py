"""The monthly load cycle across the three tiers: stage the latest missing month and promote it."""

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillbook.functions.dates import TRADING_WEEKDAYS
from tillbook.plans.loading.production import ProductionTable, closed_months
from tillbook.plans.loading.promotion import (
    NO_OP,
    SUCCESS,
    Promotion,
    attempt_promotion,
    promote,
)
from tillbook.plans.months import MissingMonth, find_missing_months, filter_to_months
from tillbook.sources.inputs import Inputs, adopt, read_tier
from tillbook.sources.schemas import SALE_SCHEMA
from tillbook.sources.scratch import new_workspace
from tillbook.sources.stored import StoredTable

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StagingResult:
    """The staged month, if any, and the number of rows written.

    `held` lists the incomplete months that were deferred. `due` lists the other missing months,
    starting with the staged one.
    """

    month: date | None = None
    rows: int = 0
    held: tuple[MissingMonth, ...] = ()
    due: tuple[MissingMonth, ...] = ()

    @property
    def status(self) -> str:
        return SUCCESS if self.month else NO_OP


@dataclass(frozen=True)
class Cycle:
    """The result of one staging and promotion run."""

    staged: StagingResult
    promotion: Promotion

    @property
    def status(self) -> str:
        return self.promotion.status

    @property
    def loaded_months(self) -> tuple[date, ...]:
        return self.promotion.pending if self.promotion.rows_inserted else ()


class Warehouse:
    """Manages loads across the source, staging and production tiers.

    The source is any Parquet dataset and is read-only. The other two are stored tables. Their
    contents are the only state, so a new instance resumes where an earlier run stopped.

    Loading a month closes it permanently. If its sales do not yet span its `trading_weekdays`, the
    load logs a warning and, with `hold_unfinished`, defers the month to a later run.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        staging: str,
        production: str,
        trading_weekdays: Collection[int] = TRADING_WEEKDAYS,
    ):
        self.spark = spark
        self.source = source
        self.staging = StoredTable(spark, staging, SALE_SCHEMA)
        self.production = ProductionTable(spark, production)
        self.trading_weekdays = trading_weekdays

    @classmethod
    def trial(
        cls, spark: SparkSession, data_dir: str, staged: bool = False
    ) -> "Warehouse":
        """Shallow-clone a folder's tiers into a new workspace; staging is empty unless `staged`.

        The clone references the original files, so only newly loaded data is written.
        """
        inputs = Inputs(spark, data_dir)
        workspace = new_workspace(spark, "warehouse")
        clone = cls(
            spark,
            inputs.location("source_sale"),
            f"{workspace}/staging",
            f"{workspace}/prod",
        )
        adopt(clone.production, inputs.location("prod_sale"))
        if staged:
            adopt(clone.staging, inputs.location("staging_sale"))
        return clone

    def read_source(self) -> DataFrame:
        return read_tier(self.spark, self.source)

    def _stage(
        self,
        source: DataFrame,
        backlog: Collection[MissingMonth],
        hold_unfinished: bool,
    ) -> StagingResult:
        incomplete = tuple(
            missing
            for missing in backlog
            if not missing.is_finished(self.trading_weekdays)
        )
        deferred = incomplete if hold_unfinished else ()
        due = tuple(missing for missing in backlog if missing not in deferred)
        for missing in incomplete:
            if missing in (*deferred, *due[:1]):
                action = (
                    "it is held back" if deferred else "loading closes it all the same"
                )
                coverage = f"{missing.month:%Y-%m} has sales only from {missing.earliest} to {missing.latest}"
                log.warning("unfinished month: %s; %s", coverage, action)
        if not due:
            return StagingResult(held=deferred)
        snapshot = self.staging.overwrite(filter_to_months(source, [due[0].month]))
        return StagingResult(due[0].month, snapshot.read().count(), deferred, due)

    def stage_latest_month(self, hold_unfinished: bool = False) -> StagingResult:
        """Overwrite staging with the latest source month missing from production.

        Rows are staged without validation. If there is no such month, staging is left unchanged.
        """
        source = self.read_source()
        backlog = find_missing_months(source, closed_months(self.production.snapshot()))
        return self._stage(source, backlog, hold_unfinished)

    def promote(self) -> Promotion:
        """Append staging's new months to production, raising a distinct error for each failure."""
        return promote(self.staging.read(), self.production)

    def _finish_cycle(self, staged: StagingResult) -> Cycle:
        if staged.month:
            return Cycle(
                staged, attempt_promotion(self.staging.read(), self.production)
            )
        snapshot = self.production.snapshot()
        snapshot.renew_views()
        return Cycle(staged, Promotion(rows_before=snapshot.read().count()))

    def run_cycle(self, hold_unfinished: bool = False) -> Cycle:
        """Stage, then promote if anything was staged. A rejection is reported, not raised."""
        return self._finish_cycle(self.stage_latest_month(hold_unfinished))

    def drain_backlog(self, hold_unfinished: bool = False) -> list[Cycle]:
        """Run cycles until one fails or is a no-op. A rejected month blocks all older ones."""
        cycles = [self.run_cycle(hold_unfinished)]
        source = self.read_source()
        while cycles[-1].status == SUCCESS:
            backlog = cycles[-1].staged.due[1:]
            cycles.append(
                self._finish_cycle(self._stage(source, backlog, hold_unfinished))
            )
        return cycles
