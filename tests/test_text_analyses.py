"""Tests for city matching, search terms and log templates. The misspellings and malformed lines are synthetic."""

import random
import re
from collections import Counter, defaultdict
from datetime import date
from urllib.parse import unquote_plus

import pytest

from tests.support.frames import (
    create_df,
    create_lines_df,
    make_log_line,
    sql_rows,
    collect_sorted,
)
from tilltrail.operators.logs import queries
from tilltrail.operators.logs.marketing import search_terms
from tilltrail.operators.logs.parsing import parse_hits
from tilltrail.operators.logs.templates import extract_reject_templates
from tilltrail.operators.sales.cities import match_cities
from tilltrail.operators.sales.parsing import clean_sales
from tilltrail.sources.tables import SCHEMAS


def edit_distance(source, target):
    costs = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        prev_costs, costs = costs, [i]
        for j, target_char in enumerate(target):
            costs.append(
                min(
                    costs[-1] + 1,
                    prev_costs[j + 1] + 1,
                    prev_costs[j] + (source_char != target_char),
                )
            )
    return costs[-1]


def extract_search_term(resource):
    values = [
        param[2:]
        for param in resource.partition("?")[2].split("&")
        if param.startswith("q=")
    ]
    if (
        not values
        or re.search("%(?![0-9a-fA-F]{2})", values[0])
        or "\ufffd" in unquote_plus(values[0])
    ):
        return ""
    return " ".join(filter(None, unquote_plus(values[0]).lower().split(" ")))


@pytest.mark.parametrize("max_distance", [1, 2, 3])
def test_city_matching_agrees_with_brute_force(spark, any_limits, max_distance):
    rng = random.Random(max_distance)
    words = [
        "".join(rng.choices("aAbéÉè𝒩-", k=rng.randrange(1, 10))) for _ in range(460)
    ]
    names = words[:60] + ["Le Mans", "İzmir", "", "x" * 300]
    city_counts = Counter(words[50:] + ["LeMans", "izmir", "x" * 149 + "y" + "x" * 149])
    sales = clean_sales(
        create_lines_df(
            spark, [f"2024-01-01 {city} pen 2" for city in city_counts.elements()]
        )
    )
    directory = create_df(
        spark,
        SCHEMAS["city_directory"],
        [(name, None, date(2020, 1, 1)) for name in names * 2],
    )

    expected = []
    for city, count in sorted(city_counts.items()):
        distance, _, name = min(
            (edit_distance(city.lower(), name.lower()), name != city, name)
            for name in names
        )
        expected.append(
            (
                city,
                *((name, distance) if distance <= max_distance else (None, None)),
                count,
                2 * count,
            )
        )
    assert collect_sorted(match_cities(sales, directory, max_distance)) == expected


def test_search_terms_are_decoded_once(spark):
    valid_queries = [
        "q=Red+PEN",
        "faq=x&q=+red%20%20pen+&q=ink",
        "q=%2520",
        "q=%C3%89t%c3%A9",
        "q=ÉTÉ",
        "&q=a%2Bb?c%09",
    ]
    invalid_queries = [
        "",
        "Q=x",
        "x=1?q=y",
        "q=&q=x",
        "q=+",
        "q=5%",
        "q=%zz",
        "q=%+1",
        "q=%C3",
        "q=%EF%BF%BD",
        "q=%ED%A0%80",
    ]
    lines = [
        make_log_line(resource=f"/search?{query}")
        for query in valid_queries + invalid_queries
    ]
    lines += [
        make_log_line(resource="/search?q=red+pen", ip="other", status=500),
        make_log_line(resource="/search/?q=x"),
    ]
    assert collect_sorted(search_terms(parse_hits(create_lines_df(spark, lines)))) == [
        ("%20", 1, 1, 0),
        ("a+b?c\t", 1, 1, 0),
        ("red pen", 3, 2, 1),
        ("été", 2, 1, 0),
    ]


def test_search_terms_on_realistic_tables(spark, large_sample_dir):
    hits_by_term = defaultdict(list)
    for hit in sql_rows("hits", large_sample_dir):
        if hit["path"] == "/search" and extract_search_term(hit["resource"]):
            hits_by_term[extract_search_term(hit["resource"])].append(hit)
    assert collect_sorted(queries.log_search_terms(spark, large_sample_dir)) == sorted(
        (
            term,
            len(hits),
            len({hit["ip"] for hit in hits}),
            sum(hit["status"] >= 400 for hit in hits),
        )
        for term, hits in hits_by_term.items()
    )


def test_templates_distinguish_formats_and_preserve_constant_tokens(spark):
    lines = [make_log_line(), None, ""]
    for i, pool in enumerate(["red", "green", "blue"]):
        request = make_log_line(
            second=i, ip=f"10.0.0.{i}", resource=f"/{pool}", user=pool
        )
        lines.append(f"[warn] worker {i} lost pool {pool}")
        lines += [request.replace("+", "-"), request.replace(" HTTP/1.1", "")]
    suffix = '<n> <n> "<referrer>" "<agent>"'
    templates = extract_reject_templates(create_lines_df(spark, lines))
    assert collect_sorted(
        templates.select("template", "reason", "line_count", "example_line")
    ) == [
        (
            f'<client> - <user> [<time> +<n>] "<method> <resource>" {suffix}',
            "bad_layout",
            3,
            lines[5],
        ),
        (
            f'<client> - <user> [<time> -<n>] "<method> <resource> <protocol>" {suffix}',
            "negative_offset",
            3,
            lines[4],
        ),
        ("<empty>", "blank", 2, None),
        ("[warn] worker <n> lost pool <word>", "bad_layout", 3, lines[3]),
    ]


def test_top_templates_cover_most_rejected_lines(spark, sample_dir):
    counts = sorted(
        (
            row.line_count
            for row in queries.log_reject_templates(spark, sample_dir).collect()
        ),
        reverse=True,
    )
    audit = sql_rows("log_reject_audit", sample_dir)
    assert sum(counts) == sum(
        row["line_count"] for row in audit if row["outcome"] != "accepted"
    )
    assert sum(counts[:25]) >= 0.9 * sum(counts)
