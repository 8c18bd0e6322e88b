"""Forecasts each city's monthly sales from shared seasonality and a per-city trend.

A single city's series is too noisy to estimate seasonality, so a constant growth rate and month-of-year effects are
fitted to the monthly totals across all cities. Each city's share of those totals is then extrapolated linearly, with
the slope shrunk towards zero according to the city's signal-to-noise ratio.

Both fits use every training month. Weights decay slowly with age, so that a sale misdated by decades cannot skew
the trend.
"""

import logging

import numpy as np
from pyspark.sql import DataFrame

from tilltrail.functions.columns import aliased_columns
from tilltrail.functions.numbers import cast_money
from tilltrail.plans.joins import join_lookup
from tilltrail.plans.lineage import checkpoint

TEST_MONTHS = 6
MIN_TRAINING_MONTHS = 24

_MONTHS_PER_YEAR = 12
_RECENCY_WEIGHT = f"(1 / (1 + pow(month / {8 * _MONTHS_PER_YEAR}, 4)))"
# Ridge penalty that keeps the growth and seasonal coefficients at 0 where the data leaves them underdetermined.
_RIDGE = 1e-6
# A misplaced decimal point can inflate a month, so totals are clipped to this multiple of the city's 90th percentile.
_OUTLIER_FACTOR = 2

logger = logging.getLogger(__name__)


def forecast_monthly_sales(sales: DataFrame) -> DataFrame:
    """Forecast the last ``TEST_MONTHS`` months of cleaned sales from earlier months, for cities with enough history.

    Each row also includes the ``actual`` total and ``last_year``, the seasonal naive baseline. A city with no sales
    in the last training year is forecast as 0.
    """
    month_index_expr = f"year(sale_date) * {_MONTHS_PER_YEAR} + month(sale_date) - 1"
    monthly_totals = checkpoint(
        sales.groupBy("city", *aliased_columns(month=month_index_expr)).agg(
            *aliased_columns(total="sum(amount)")
        )
    )
    (last_month,) = monthly_totals.selectExpr("coalesce(max(month), 0)").first()
    test_start = last_month - TEST_MONTHS + 1

    # From here on, month indices are relative to the first test month, so training months are negative.
    history = checkpoint(
        _prepare_city_history(
            monthly_totals.selectExpr(
                "city", f"month - ({test_start}) AS month", "total"
            )
        )
    )
    monthly_volumes = history.groupBy("month").agg(
        *aliased_columns(volume="sum(abs(tamed))")
    )
    volumes_with_recency = checkpoint(
        monthly_volumes.filter("volume > 0").select(
            "*", *aliased_columns(recency=_RECENCY_WEIGHT)
        )
    )
    # Safe to collect: there is at most one row per month.
    months, volume, recency = (
        np.array(sorted(volumes_with_recency.collect()), float).reshape(-1, 3).T
    )
    volume_forecast = _forecast_total_volumes(months.astype(int), volume, recency)
    city_trends = _fit_city_trends(
        join_lookup(history, volumes_with_recency, ["month"], "left"),
        months,
        volume,
        recency,
    )
    output_columns = aliased_columns(
        month_start=f"add_months(make_date({test_start // _MONTHS_PER_YEAR}, {test_start % _MONTHS_PER_YEAR + 1}, 1), month)",
        actual="actuals[month]",
        last_year="year_before[month]",
        forecast="if(is_active, greatest(share + slope * month, 0) * curve, 0)",
    )
    forecasts = checkpoint(
        city_trends.selectExpr(
            "*",
            f"posexplode({_double_array_literal(volume_forecast)}) AS (month, curve)",
        ).select("city", *output_columns)
    )
    logger.info(
        "Total absolute error over the test months: %s",
        compute_forecast_errors(forecasts),
    )
    return forecasts


def compute_forecast_errors(forecasts: DataFrame) -> dict[str, float]:
    """Return the total absolute error of ``forecast`` and of the ``last_year`` baseline."""
    error_exprs = {
        name: f"coalesce(double(sum(abs({name} - actual))), 0)"
        for name in ("forecast", "last_year")
    }
    return forecasts.agg(*aliased_columns(**error_exprs)).first().asDict()


def _prepare_city_history(monthly_totals: DataFrame) -> DataFrame:
    """Filter to cities with enough training months and add ``tamed``, the training total with outliers clipped."""
    training_total = "if(month < 0, double(total), NULL)"
    city_stats = aliased_columns(
        training_months=f"count({training_total}) OVER (PARTITION BY city)",
        bound=f"{_OUTLIER_FACTOR} * percentile(abs({training_total}), 0.9) OVER (PARTITION BY city)",
    )
    return (
        monthly_totals.select("*", *city_stats)
        .filter(f"training_months >= {MIN_TRAINING_MONTHS}")
        .select(
            *monthly_totals.columns,
            *aliased_columns(
                tamed="if(month < 0, greatest(-bound, least(total, bound)), NULL)"
            ),
        )
    )


def _forecast_total_volumes(
    months: np.ndarray, volume: np.ndarray, recency: np.ndarray
) -> np.ndarray:
    """Forecast total sales for the test months with a log-linear fit of level, trend and seasonality."""

    def build_design_matrix(month_indices: np.ndarray) -> np.ndarray:
        return np.column_stack(
            [
                np.ones(len(month_indices)),
                month_indices / _MONTHS_PER_YEAR,
                np.eye(_MONTHS_PER_YEAR)[month_indices % _MONTHS_PER_YEAR],
            ]
        )

    weighted_design = build_design_matrix(months).T * recency
    penalty = np.diag([_RIDGE**2, *[_RIDGE] * (_MONTHS_PER_YEAR + 1)])
    coefficients = np.linalg.solve(
        weighted_design @ build_design_matrix(months) + penalty,
        weighted_design @ np.log(volume),
    )
    return np.exp(build_design_matrix(np.arange(TEST_MONTHS)) @ coefficients)


def _fit_city_trends(
    history: DataFrame, months: np.ndarray, volume: np.ndarray, recency: np.ndarray
) -> DataFrame:
    """Return each city's ``share`` of total sales at month 0, its ``slope``, and its actual and prior-year totals.

    Uses least squares weighted by recency and volume. The fit is computed from plain sums, so a missing month
    implicitly counts as zero sales.
    """
    weights = recency * volume
    total_weight = weights.sum() or 1.0
    mean_month = weights @ months / total_weight
    month_sum_squares = weights @ (months - mean_month) ** 2 or 1.0

    def build_totals_array(start_month: int) -> str:
        sum_exprs = (
            cast_money(f"sum(if(month = {start_month + offset}, total, 0))")
            for offset in range(TEST_MONTHS)
        )
        return f"array({', '.join(sum_exprs)})"

    city_stats = aliased_columns(
        mean=f"coalesce(sum(recency * tamed), 0) / {total_weight}D",
        raw_slope=f"coalesce(sum(recency * tamed * (month - {mean_month}D)), 0) / {month_sum_squares}D",
        squares="coalesce(sum(recency * pow(tamed, 2) / volume), 0)",
        is_active=f"bool_or(month BETWEEN -{_MONTHS_PER_YEAR} AND -1)",
        actuals=build_totals_array(0),
        year_before=build_totals_array(-_MONTHS_PER_YEAR),
    )
    explained_sum_squares = f"pow(raw_slope, 2) * {month_sum_squares}"
    residual_variance = f"greatest(squares - {total_weight}D * pow(mean, 2) - {explained_sum_squares}, 0) / {max(recency.sum() - 2, 1)}D"
    return (
        history.groupBy("city")
        .agg(*city_stats)
        .select(
            "*",
            *aliased_columns(
                slope=f"raw_slope * coalesce(try_divide({explained_sum_squares}, {explained_sum_squares} + {residual_variance}), 0)"
            ),
        )
        .select(
            "city",
            "is_active",
            "actuals",
            "year_before",
            "slope",
            *aliased_columns(share=f"mean - slope * {mean_month}D"),
        )
    )


def _double_array_literal(values: np.ndarray) -> str:
    return f"array({', '.join(f'{value}D' for value in values)})"
