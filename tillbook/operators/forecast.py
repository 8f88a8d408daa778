"""Least-squares forecasts for any number of monthly series at once.

All series share the same training months, so terms that depend only on the months are constants
and fitting each series reduces to a few weighted sums. Missing months are treated as zero without
generating rows for them.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from statistics import NormalDist, fmean

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.operators.series import PERIOD, Axis, fill_gaps, series_window_sql

NULL_DOUBLE_SQL = "cast(NULL AS double)"


def _period_filter_sql(periods: Sequence[int]) -> str:
    return f"{PERIOD} IN ({', '.join(map(str, periods))})"


def _window_sum_sql(term: str, periods: Sequence[int], window: str = "") -> str:
    return f"cast(sum(if({_period_filter_sql(periods)}, coalesce({term}, 0), 0)) {window} AS double)"


@dataclass(frozen=True)
class Trend:
    """A least-squares linear trend of the `value` column. Needs at least two `training` periods."""

    value: str
    training: Sequence[int]

    def coefficients(self, window: str = "") -> list[Column]:
        """Return `Level` (at the mean training period) and `Slope`, as aggregates or over a window.

        The weights are integers, so decimal sums are exact regardless of row order.
        """
        count = len(self.training)
        period_sum = sum(self.training)
        level = slope = NULL_DOUBLE_SQL
        if count >= 2:
            weighted = f"{self.value} * ({count}L * {PERIOD} - {period_sum}L)"
            divisor = (
                sum((count * period - period_sum) ** 2 for period in self.training)
                / count
            )
            level = f"{_window_sum_sql(self.value, self.training, window)} / {count}"
            slope = f"{_window_sum_sql(weighted, self.training, window)} / {divisor}D"
        return [F.expr(level).alias("Level"), F.expr(slope).alias("Slope")]

    def at(self, period_sql: str) -> Column:
        """Evaluate the trend at `period_sql`. Requires the `Level` and `Slope` columns."""
        return F.expr(
            f"Level + Slope * ({period_sql} - {fmean(self.training or [0])}D)"
        )


def extend_with_trend(
    series_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    axis: Axis,
    horizon: int,
    zero_cols: Sequence[str] = (),
    start: int | None = None,
) -> DataFrame:
    """Fill gaps in each series and extend it `horizon` periods past the axis with a linear trend.

    Series begin at `start`, which defaults to the first period of the axis. `Kind` is 'actual' or
    'forecast', and `Forecast` holds the trend on forecast rows. `value_col` and `zero_cols` are 0
    in all added rows.
    """
    trend = Trend(value_col, axis.complete)
    start = axis.first if start is None else start
    filled_df = fill_gaps(
        series_df, keys, start, axis.last + horizon, zero=[value_col, *zero_cols]
    )
    is_forecast = F.col(PERIOD) > axis.last
    return filled_df.select("*", *trend.coefficients(series_window_sql(keys))).select(
        *filled_df.columns,
        F.when(is_forecast, "forecast").otherwise("actual").alias("Kind"),
        F.when(is_forecast, trend.at(PERIOD)).alias("Forecast"),
    )


def seasonal_forecast(
    series_df: DataFrame, keys: Sequence[str], value_col: str, axis: Axis, horizon: int
) -> DataFrame:
    """Return the `Trend` and `Forecast` of each series for the `horizon` months after the axis.

    The forecast is the trend plus the mean residual for the same calendar month, which is
    equivalent to extrapolating that month's mean along the slope.
    """
    trend = Trend(value_col, axis.complete)
    season_structs = []
    for month in range(12):
        periods = [period for period in axis.complete if period % 12 == month]
        mean = (
            f"{_window_sum_sql(value_col, periods)} / {len(periods)}"
            if periods
            else NULL_DOUBLE_SQL
        )
        season_structs.append(
            f"struct({mean} AS mean, {fmean(periods or [0])}D AS centre)"
        )
    fitted_df = series_df.groupBy(*keys).agg(
        *trend.coefficients(),
        F.expr(f"array({', '.join(season_structs)})").alias("Seasons"),
    )
    future_periods = (
        f"explode(slice(sequence({axis.last}, {axis.last + horizon}), 2, {horizon}))"
    )
    season = f"Seasons[{PERIOD} % 12]"
    seasonal_estimate = F.expr(f"{season}.mean + Slope * ({PERIOD} - {season}.centre)")
    return fitted_df.selectExpr("*", f"{future_periods} AS {PERIOD}").select(
        *keys,
        PERIOD,
        trend.at(PERIOD).alias("Trend"),
        F.coalesce(seasonal_estimate, trend.at(PERIOD)).alias("Forecast"),
    )


def _student_t_quantile(probability: float, dof: int) -> float:
    """Approximate a Student's t quantile with the Cornish-Fisher expansion.

    Accurate to 0.2% for 8 or more degrees of freedom.
    """
    z = NormalDist().inv_cdf(probability)
    return z + (z**3 + z) / (4 * dof) + (5 * z**5 + 16 * z**3 + 3 * z) / (96 * dof**2)


def harmonic_forecast(
    series_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    training: Sequence[int],
    confidence: float = 0.95,
) -> DataFrame:
    """Add `Forecast`, `Lower` and `Upper` to gap-free series using harmonic regression.

    The model is a linear trend plus one annual harmonic. Two or three years of history give only
    two or three observations per calendar month, so twelve monthly effects would carry any
    partially loaded month into the forecast. A harmonic needs only two parameters. The bounds are
    the regression's prediction interval.
    """
    months = np.array(training)
    mean_period = float(months.mean())
    angles = 2 * np.pi * (months % 12) / 12
    ones = np.ones(len(months))
    design_matrix = np.column_stack(
        [ones, months - mean_period, np.sin(angles), np.cos(angles)]
    )
    angle = f"2 * pi() * ({PERIOD} % 12) / 12"
    terms = ["1D", f"({PERIOD} - {mean_period}D)", f"sin({angle})", f"cos({angle})"]
    dof = len(training) - len(terms)
    if dof < 1:
        raise ValueError(f"a yearly wave needs more than {len(terms)} training months")
    gram_inverse = np.linalg.pinv(design_matrix.T @ design_matrix).tolist()

    def weighted_sum_sql(factors: Sequence[str]) -> str:
        return " + ".join(
            f"_weight{index} * {factor}" for index, factor in enumerate(factors)
        )

    window = series_window_sql(keys)
    weights = [
        f"{' + '.join(f'{coef}D * {term}' for coef, term in zip(row, terms))} AS _weight{index}"
        for index, row in enumerate(gram_inverse)
    ]
    moments = [
        _window_sum_sql(f"{value_col} * {term}", training, window) for term in terms
    ]
    fitted_df = series_df.selectExpr("*", *weights).selectExpr(
        *series_df.columns,
        f"{weighted_sum_sql(moments)} AS Forecast",
        f"{weighted_sum_sql(terms)} AS _leverage",
    )
    variance = f"{_window_sum_sql(f'pow({value_col} - Forecast, 2)', training, window)} / {dof}"
    quantile = _student_t_quantile((1 + confidence) / 2, dof)
    return fitted_df.selectExpr(
        "*", f"{quantile}D * sqrt({variance} * (1 + _leverage)) AS _reach"
    ).selectExpr(
        *series_df.columns,
        "Forecast",
        "Forecast - _reach AS Lower",
        "Forecast + _reach AS Upper",
    )
