"""Fuzz tests comparing the parsers with their DuckDB reference queries on randomly mutated synthetic lines."""

import random

import pytest

from tests.support.frames import (
    assert_df_matches,
    timestamp_at,
    make_log_rows,
    run_reference_sql,
    write_tables,
)
from tilltrail.catalog import QUERIES

LOG_LINES = [
    'a - u [29/Feb/2024:23:59:59 +1800] "GET /a?b H" 200 10 "r" "a\\"b"',
    'a - - [31/Jan/1970:00:00:00 -0030] "GET /api/ H" 2147483647 9223372036854775807',
    'a - - [30/Jun/2099:19:50:50 +0000] "GET / H" 399 - "" "-" x',
]
SALES_LINES = [
    "2024-02-29 L p 12.50",
    "1970-04-30 L p -999999999999",
    "2099-12-31 L p 1e2f",
    "0400-02-29 L p 0x1.8p6",
]
SALES_LINES += ["date L p NaN", "2023-02-28 L p Infinity"]
MUTATION_CHARS = '0123456789  \t\x0b\x0c\x00\x1a\x85\xa0\u2028"\\[]+-./:?eEdDfFxpa٤𝒩'


def generate_mutations(seed_lines, count):
    rng = random.Random(7)
    for _ in range(count):
        line = rng.choice(seed_lines)
        for _ in range(rng.randrange(1, 4)):
            position = rng.randrange(len(line) + 1)
            line = (
                line[:position]
                + rng.choice(["", *MUTATION_CHARS])
                + line[position + rng.randrange(2) :]
            )
        yield line


@pytest.fixture(scope="module")
def mutated_dir(tmp_path_factory):
    sales_rows = [
        (index, index, 1, timestamp_at(0), line)
        for index, line in enumerate(generate_mutations(SALES_LINES, 20_000))
    ]
    log_rows = [
        (row[0], str(row[0]), *row[2:])
        for row in make_log_rows(generate_mutations(LOG_LINES, 20_000))
    ]
    return write_tables(
        tmp_path_factory.mktemp("mutated"), sales_text=sales_rows, access_log=log_rows
    )


@pytest.mark.parametrize(
    "name",
    [
        "sales_clean_lines",
        "sales_parse",
        "sales_ingest_job",
        "log_parse",
        "log_parse_combined",
        "log_reject_audit",
    ],
)
def test_parsers_match_reference_sql(spark, mutated_dir, name):
    assert_df_matches(
        QUERIES[name](spark, mutated_dir), run_reference_sql(name, mutated_dir)
    )
