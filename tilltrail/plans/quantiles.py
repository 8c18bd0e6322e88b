"""Exact quantiles computed from histograms, without collecting a group's values in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tilltrail.plans.ordering import group_sum, build_ordered_groups, running_sum


def with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Add the cumulative and total counts that :func:`quantile` needs to a histogram of value counts per group."""
    groups = build_ordered_groups(histogram, keys, [value_col])
    return groups.measure(
        _last_place=running_sum(count_col), _places=group_sum(count_col)
    ).rows()


def quantile(value_col: str, percentile: int) -> str:
    """Build an aggregate over :func:`with_cumulative_counts` for the value at rank ``ceil(percentile * n / 100)``."""
    return f"min(if(_last_place * 100 >= _places * {percentile}, {value_col}, NULL))"
