"""Joins clean sales to the city directory for province lookups and fuzzy city name matching."""

from pyspark.sql import DataFrame

from tilltrail.functions.columns import aliased_columns
from tilltrail.functions.numbers import cast_money
from tilltrail.plans.joins import join_lookup
from tilltrail.plans.lineage import checkpoint

UNKNOWN_PROVINCE = "UNKNOWN"


def totals_by_province_year(sales: DataFrame, directory: DataFrame) -> DataFrame:
    """Aggregate sale count, total and distinct cities per year and province, using the province as of the sale date.

    A directory entry is valid until the city's next entry. Conflicting entries with the same ``valid_from`` resolve
    to the province that sorts first.
    """
    province_history = (
        directory.groupBy("city", "valid_from")
        .agg(*aliased_columns(province="min(province)"))
        .groupBy("city")
        .agg(
            *aliased_columns(
                newest_first="sort_array(collect_list(struct(valid_from, province)), false)"
            )
        )
    )
    # Both sides have at most one entry per city and calendar day, so a high-volume city cannot skew the join.
    daily_sales = sales.groupBy("city", "sale_date").agg(
        *aliased_columns(sales="count(*)", amount="sum(amount)")
    )
    effective_entry = (
        "get(filter(newest_first, entry -> entry.valid_from <= sale_date), 0)"
    )
    return (
        daily_sales.join(province_history, "city", "left")
        .groupBy(
            *aliased_columns(
                province=f"coalesce({effective_entry}.province, '{UNKNOWN_PROVINCE}')",
                year="year(sale_date)",
            )
        )
        .agg(
            *aliased_columns(
                sale_count="sum(sales)",
                total=cast_money("sum(amount)"),
                cities="count(DISTINCT city)",
            )
        )
    )


def match_cities(
    sales: DataFrame, directory: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return each raw city name with its sales totals and the closest directory name within ``max_distance``, if any.

    Uses the Levenshtein distance of the lowercased names. Ties prefer an exact match, then the name that sorts first.
    """
    city_totals = checkpoint(
        sales.groupBy("city").agg(
            *aliased_columns(sale_count="count(*)", total=cast_money("sum(amount)"))
        )
    )
    directory_names = directory.selectExpr("city AS name").distinct()
    matches = (
        _find_candidate_pairs(city_totals.select("city"), directory_names, max_distance)
        .select(
            "city",
            "name",
            *aliased_columns(
                edits=f"levenshtein(lower(city), lower(name), {max_distance})"
            ),
        )
        .filter("edits >= 0")
        .groupBy("city")
        .agg(
            *aliased_columns(
                matched_city="min_by(name, struct(edits, name != city, name))",
                distance="min(edits)",
            )
        )
    )
    return city_totals.join(matches, "city", "left").select(
        "city", "matched_city", "distance", "sale_count", "total"
    )


def _find_candidate_pairs(
    cities: DataFrame, names: DataFrame, max_distance: int
) -> DataFrame:
    """Generate candidate ``city`` and ``name`` pairs with an equi-join, including all within ``max_distance`` edits.

    If a name is split into ``max_distance + 1`` segments, at least one is unchanged by the edits and shifted by no
    more positions than the number of segments before it (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2012).
    """

    def segment_start(segment_index: str) -> str:
        return f"int(name_length * ({segment_index}) DIV {max_distance + 1})"

    def extract_segment(text: str, shift: str) -> str:
        return f"substr(lower({text}), {segment_start('piece')} + {shift} + 1, {segment_start('piece + 1')} - {segment_start('piece')})"

    segment_indices = f"explode(sequence(0, {max_distance})) AS piece"
    inverted_index = names.selectExpr(
        "name", "length(lower(name)) AS name_length", segment_indices
    ).selectExpr("*", f"{extract_segment('name', '0')} AS letters")
    probes = (
        cities.selectExpr(
            "city",
            f"explode(sequence(-{max_distance}, {max_distance})) AS growth",
            segment_indices,
        )
        .selectExpr(
            "*",
            "length(lower(city)) - growth AS name_length",
            "explode(sequence(-piece, piece)) AS shift",
        )
        .filter(
            f"abs(growth - shift) <= {max_distance} - piece AND name_length >= 0 AND {segment_start('piece')} + shift >= 0"
        )
        .selectExpr(
            "city",
            "name_length",
            "piece",
            f"{extract_segment('city', 'shift')} AS letters",
        )
    )
    return join_lookup(
        probes, inverted_index, ["name_length", "piece", "letters"]
    ).select("city", "name")
