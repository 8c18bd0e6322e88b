"""Assigns clients to network operators by longest prefix match."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode_outer

from tilltrail.functions.addresses import (
    IPV4_BITS,
    IPV4_PATTERN,
    ipv4_to_int,
    network_prefix,
)
from tilltrail.functions.columns import aliased_columns
from tilltrail.functions.http import ERROR_COUNT
from tilltrail.functions.numbers import try_cast_bigint, decimal_sum
from tilltrail.plans.joins import join_lookup
from tilltrail.plans.lineage import checkpoint

UNLISTED = "UNLISTED"
NOT_IPV4 = "NOT_IPV4"


def clean_network_blocks(blocks: DataFrame) -> DataFrame:
    """Parse valid, named IPv4 CIDR blocks and keep the smallest ``operator`` name per ``length`` and ``prefix``."""
    cidr_columns = aliased_columns(
        address=ipv4_to_int("substring_index(cidr_block, '/', 1)"),
        length="try_cast(substring_index(cidr_block, '/', -1) AS int)",
    )
    return (
        blocks.filter(
            rf"network_name IS NOT NULL AND cidr_block RLIKE r'^{IPV4_PATTERN}/\d\d?\z'"
        )
        .select("network_name", *cidr_columns)
        .filter(f"length <= {IPV4_BITS}")
        .groupBy("length", *aliased_columns(prefix=network_prefix("address", "length")))
        .agg(*aliased_columns(operator="min(network_name)"))
    )


def traffic_by_network(requests: DataFrame, blocks: DataFrame) -> DataFrame:
    """Aggregate requests, errors, bytes and clients per network operator, using longest prefix match.

    Requests are pre-aggregated by client. Each client is then looked up once per distinct prefix length, which
    turns the range join into an equi-join.
    """
    client_aggs = aliased_columns(
        hits="count(*)", failures=ERROR_COUNT, volume=decimal_sum("response_size")
    )
    clients = requests.groupBy("ip").agg(*client_aggs)
    valid_blocks = checkpoint(clean_network_blocks(blocks))
    prefix_lengths = valid_blocks.selectExpr("collect_set(length)").scalar()
    client_prefixes = (
        clients.select("*", *aliased_columns(address=ipv4_to_int("ip")))
        .select("*", posexplode_outer(prefix_lengths).alias("attempt", "length"))
        .select(
            "*",
            *aliased_columns(prefix=network_prefix("coalesce(address, -1)", "length")),
        )
    )
    network_name = (
        f"coalesce(operator, if(address IS NULL, '{NOT_IPV4}', '{UNLISTED}'))"
    )
    return (
        join_lookup(client_prefixes, valid_blocks, ["length", "prefix"], "left")
        .filter(
            "operator IS NOT NULL OR coalesce(attempt, 0) = 0"
        )  # Keep all matches and at least one row per client.
        .groupBy(*clients.columns, "address")
        .agg(
            *aliased_columns(
                operator="max_by(operator, if(operator IS NULL, NULL, length))"
            )
        )
        .groupBy(*aliased_columns(network_name=network_name))
        .agg(
            *aliased_columns(
                requests="sum(hits)",
                errors="sum(failures)",
                bytes=try_cast_bigint("sum(volume)"),
                clients="count(*)",
            )
        )
    )
