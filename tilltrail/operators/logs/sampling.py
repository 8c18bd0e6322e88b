"""Reproducible random sampling of requests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, xxhash64

from tilltrail.functions.columns import aliased_columns
from tilltrail.operators.logs.summary import count_requests_by
from tilltrail.plans.fan_in import TASK_GROUP, with_task_group
from tilltrail.plans.ranking import get_top_k


def sample_by_status(
    requests: DataFrame, sample_size: int = 100, seed: int = 0
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` requests per status, each weighted by how many requests it represents.

    Selects the rows with the smallest hashes of ``seed`` and ``line_id``, so the sample is independent of row order
    and partitioning.
    """
    sort_keys = [xxhash64(lit(seed), "line_id"), "line_id"]
    population = with_task_group(requests.select("status", "line_id", "ip", "resource"))
    candidates = get_top_k(
        population, sort_keys, sample_size, per=["status", TASK_GROUP]
    )
    sample = get_top_k(candidates, sort_keys, sample_size, per=["status"])
    return sample.join(count_requests_by(requests, "status"), "status").select(
        "status",
        *aliased_columns(
            slot="row_number() OVER (PARTITION BY status ORDER BY line_id)"
        ),
        "line_id",
        "ip",
        "resource",
        *aliased_columns(weight=f"requests / least(requests, {sample_size})"),
    )
