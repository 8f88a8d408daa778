"""Time series operators for aggregated data.

A series is a set of rows with the same `keys` and at most one row per `Period`, an integer index
of days, months or quarters. Its length is bounded by the calendar rather than by sales volume,
so a window over one series is always small.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERIOD = "Period"


@dataclass(frozen=True)
class Axis:
    """The sorted, distinct periods that contain data."""

    periods: tuple[int, ...]

    @classmethod
    def of(cls, df: DataFrame) -> "Axis":
        period_rows = df.select(PERIOD).distinct().collect()
        return cls(tuple(sorted(row[0] for row in period_rows if row[0] is not None)))

    @property
    def first(self) -> int:
        """The first period, or a placeholder if the axis is empty and so has no series."""
        return self.periods[0] if self.periods else 0

    @property
    def last(self) -> int:
        return self.periods[-1] if self.periods else 0

    @property
    def complete(self) -> tuple[int, ...]:
        """All periods except the first and last, which may contain only partial data."""
        return self.periods[1:-1]


def _window_sql(keys: Sequence[str], frame: str = "") -> str:
    partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
    return f"OVER ({partition_clause} ORDER BY {PERIOD} {frame})"


def series_window_sql(keys: Sequence[str]) -> str:
    """Return a SQL window over the whole series, ordered for deterministic floating-point sums."""
    return _window_sql(keys, "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING")


def fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    start: int | str,
    end: int | str,
    zero: Sequence[str] = (),
) -> DataFrame:
    """Add rows for the missing periods of each series from `start` to `end`, inclusive.

    The bounds are integers or SQL expressions and must cover all existing rows; `start=PERIOD`
    starts each series at its own first row. In added rows, the `zero` columns are 0 and the other
    value columns are null.
    """
    value_cols = [name for name in df.columns if name not in (*keys, PERIOD)]
    spans_df = df.selectExpr(
        "*",
        f"if(lag({PERIOD}) {_window_sql(keys)} IS NULL, {start}, {PERIOD}) AS _from",
        f"coalesce(lead({PERIOD}) {_window_sql(keys)} - 1, {end}) AS _through",
    )
    return spans_df.selectExpr(
        "*", "explode(sequence(_from, _through)) AS _period"
    ).selectExpr(
        *keys,
        f"_period AS {PERIOD}",
        *(
            f"if(_period = {PERIOD}, {name}, {0 if name in zero else 'NULL'}) AS {name}"
            for name in value_cols
        ),
    )


def _add_window_sums(df: DataFrame, window: str, sums: Mapping[str, str]) -> DataFrame:
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            name: F.expr(f"cast(sum({col}) {window} AS {dtypes[col]})")
            for name, col in sums.items()
        }
    )


def add_running_totals(df: DataFrame, keys: Sequence[str], **sums: str) -> DataFrame:
    """Add cumulative sums for each series. Include the year in `keys` for year-to-date totals."""
    return _add_window_sums(df, _window_sql(keys, "ROWS UNBOUNDED PRECEDING"), sums)


def add_trailing_totals(
    df: DataFrame, keys: Sequence[str], periods: int, **sums: str
) -> DataFrame:
    """Add rolling sums over the last `periods` periods, counting the current one and any gaps."""
    return _add_window_sums(
        df, _window_sql(keys, f"RANGE {periods - 1} PRECEDING"), sums
    )


def add_lagged_values(
    df: DataFrame, keys: Sequence[str], periods: int, **lags: str
) -> DataFrame:
    """Add columns lagged by `periods` to gap-free series. Lags before the series start are null."""
    return df.withColumns(
        {
            name: F.expr(f"lag({col}, {periods}) {_window_sql(keys)}")
            for name, col in lags.items()
        }
    )
