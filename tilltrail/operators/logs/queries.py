"""Entry points for the access log queries. Each takes a SparkSession and a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tilltrail.operators.logs import (
    abuse,
    audience,
    audits,
    failures,
    links,
    marketing,
    networks,
    sampling,
    site,
    sketches,
    summary,
    templates,
    traffic,
    visits,
)
from tilltrail.operators.logs.parsing import (
    HIT_FIELDS,
    REQUEST_FIELDS,
    parse_hits,
    parse_requests,
)
from tilltrail.sources.tables import read_table


def load_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the access log from ``data_dir`` and parse it into requests."""
    return parse_requests(read_table(spark, data_dir, "access_log"))


def load_hits(
    spark: SparkSession, data_dir: str, containing: str | None = None
) -> DataFrame:
    """Read the access log from ``data_dir`` and parse it into hits.

    Queries on a single path can pass it as ``containing`` to filter out lines without that substring before parsing.
    """
    lines = read_table(spark, data_dir, "access_log")
    return parse_hits(
        lines.filter(col("line").contains(containing)) if containing else lines
    )


def log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each well-formed log line into six typed fields."""
    return load_requests(spark, data_dir).select("line_id", *REQUEST_FIELDS)


def log_parse_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all fields of each log line that has a valid timestamp, in any time zone."""
    return load_hits(spark, data_dir).select("line_id", *HIT_FIELDS)


def log_error_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all failed requests with their parsed fields."""
    return summary.filter_error_requests(log_parse(spark, data_dir))


def log_request_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the request count, error count and error percentage."""
    return summary.request_stats(load_requests(spark, data_dir))


def log_requests_by_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per client IP."""
    return summary.count_requests_by(load_requests(spark, data_dir), "ip")


def log_requests_by_resource(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per resource."""
    return summary.count_requests_by(load_requests(spark, data_dir), "resource")


def log_top_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five client IPs by request count."""
    return summary.top_values(load_requests(spark, data_dir), "ip")


def log_top_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five resources by request count."""
    return summary.top_values(load_requests(spark, data_dir), "resource")


def log_status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per HTTP status."""
    return summary.status_distribution(load_requests(spark, data_dir))


def log_reject_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many lines the parser rejects per server, and why."""
    return audits.audit_rejects(read_table(spark, data_dir, "access_log"))


def log_reject_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract recurring templates from rejected lines to show which formats need support."""
    return templates.extract_reject_templates(read_table(spark, data_dir, "access_log"))


def log_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, duplicate and late-arriving lines per log file."""
    return audits.audit_delivery(read_table(spark, data_dir, "access_log"))


def log_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily delivery lag per server to detect stalled log shippers and clock skew."""
    return audits.delivery_lag(load_hits(spark, data_dir))


def log_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled hourly time series of traffic per server."""
    return traffic.hourly_traffic(load_hits(spark, data_dir))


def log_daily_top_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's five most requested resources and how their ranking changed."""
    return traffic.daily_top_resources(load_hits(spark, data_dir))


def log_route_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize errors and response sizes per endpoint."""
    return traffic.route_health(load_hits(spark, data_dir))


def log_traffic_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and errors per network operator."""
    return networks.traffic_by_network(
        load_requests(spark, data_dir), read_table(spark, data_dir, "network_blocks")
    )


def log_error_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect continuous periods with a high server error rate."""
    return failures.detect_error_incidents(load_hits(spark, data_dir))


def log_error_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each server error to the client's next successful request for the same resource."""
    return failures.error_recovery(load_hits(spark, data_dir))


def log_broken_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages that link to missing resources."""
    return failures.find_broken_links(load_hits(spark, data_dir))


def log_client_peak_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each client's peak 60-second window to detect request floods and set rate limits."""
    return abuse.client_peak_rates(load_hits(spark, data_dir))


def log_signin_attacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of failed sign-ins and flag those that ended in a success."""
    return abuse.detect_signin_attacks(
        load_hits(spark, data_dir, containing=site.SIGNIN_PATH)
    )


def log_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each client's hits into visits."""
    return visits.sessionize_hits(load_hits(spark, data_dir))


def log_landing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return landing pages and their bounce rates."""
    return visits.landing_pages(load_hits(spark, data_dir))


def log_page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize visitors' page-to-page transitions."""
    return visits.page_transitions(load_hits(spark, data_dir))


def log_checkout_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily visits that reach each funnel stage: product page, basket, checkout and payment."""
    return visits.checkout_funnel(load_hits(spark, data_dir))


def log_pages_viewed_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each product page, return the five others most often viewed in the same visit."""
    return visits.pages_viewed_together(load_hits(spark, data_dir))


def log_weekly_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention for each weekly cohort of new clients."""
    return audience.weekly_retention(load_hits(spark, data_dir))


def log_active_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, weekly and monthly active clients and new clients for each day."""
    return audience.active_clients(load_hits(spark, data_dir))


def log_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve linked IP addresses and users into identity groups."""
    return audience.resolve_identity_groups(load_hits(spark, data_dir))


def log_referrer_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return external referrers and the payments attributed to them."""
    return marketing.referrer_attribution(load_hits(spark, data_dir))


def log_search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize site searches by search term."""
    return marketing.search_terms(
        load_hits(spark, data_dir, containing=site.SEARCH_PATH)
    )


def log_page_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's PageRank in the graph of followed links."""
    return links.rank_pages(load_hits(spark, data_dir))


def log_click_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum number of clicks from the home page to each page."""
    return links.click_depth(load_hits(spark, data_dir))


def log_status_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a random sample of requests, stratified by status, with sampling weights."""
    return sampling.sample_by_status(load_requests(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the clients and resources that dominate traffic."""
    return sketches.find_heavy_hitters(load_requests(spark, data_dir))


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of response size per day and status."""
    return sketches.estimate_size_quantiles(load_hits(spark, data_dir))


def approx_section_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of clients shared by each pair of site sections."""
    return sketches.estimate_section_overlap(load_hits(spark, data_dir))
