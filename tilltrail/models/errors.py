"""Predicts each request's error probability, to distinguish unexpected errors from expected ones.

The model applies hierarchical smoothing to error rates, from the whole site down to a (route, user agent) pair.
Each level blends its observed rate with the previous level's estimate, weighting its own rate by its hit count.
A request whose key is unseen at some level falls back to the estimate from the coarser levels.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_sub, expr, lit

from tilltrail.functions.columns import aliased_columns
from tilltrail.functions.http import IS_ERROR
from tilltrail.functions.times import to_date
from tilltrail.functions.urls import normalize_route, extract_section
from tilltrail.models.storage import load_json, save_json
from tilltrail.plans.joins import join_lookup
from tilltrail.plans.lineage import checkpoint, scratch_tables

TEST_DAYS = 7

# Ordered from coarse to fine. No level uses response fields, which would leak the label.
_LEVELS = {
    "by_agent": "agent",
    "by_section": f"method, {extract_section('path')}",
    "by_route": f"method, {normalize_route('path')}",
    "by_route_and_agent": f"method, {normalize_route('path')}, agent",
}
# Smoothing pseudo-count: at this many hits, a level's own rate and the previous estimate have equal weight.
_PRIOR_HITS = 5

_COUNTS_SCHEMA = "key bigint, hits bigint, errors bigint, level string"

logger = logging.getLogger(__name__)


def build_request_features(hits: DataFrame) -> DataFrame:
    """Return each hit's ``line_id``, ``log_date`` and ``is_error``, plus a hashed key for each model level."""
    key_exprs = {level: f"xxhash64({columns})" for level, columns in _LEVELS.items()}
    return hits.select(
        "line_id",
        *aliased_columns(log_date=to_date("ts"), is_error=IS_ERROR, **key_exprs),
    )


@dataclass(frozen=True)
class ErrorModel:
    """Hierarchical error model holding the overall error rate and the hit and error counts per level and key."""

    base_rate: float
    counts: DataFrame

    @classmethod
    def train(cls, features: DataFrame, model_dir: str) -> "ErrorModel":
        """Train in one pass on the output of :func:`build_request_features` and save the model to a new directory."""
        spark = features.sparkSession
        stack_args = ", ".join(f"'{level}', {level}" for level in _LEVELS)
        unpivoted = features.selectExpr(
            "is_error", f"stack({len(_LEVELS)}, {stack_args}) AS (level, key)"
        )
        counts = unpivoted.groupBy("level", "key").agg(
            *aliased_columns(hits="count(*)", errors="count_if(is_error)")
        )
        counts.write.partitionBy("level").parquet(f"{model_dir}/counts")
        (base_rate,) = features.selectExpr("coalesce(avg(double(is_error)), 0)").first()
        save_json(spark, model_dir, "model", {"base_rate": base_rate})
        return cls.load(spark, model_dir)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "ErrorModel":
        """Load a saved model."""
        counts = spark.read.schema(_COUNTS_SCHEMA).parquet(f"{model_dir}/counts")
        return cls(load_json(spark, model_dir, "model")["base_rate"], counts)

    def score(self, features: DataFrame) -> DataFrame:
        """Score the output of :func:`build_request_features`.

        Returns ``line_id``, ``is_error``, ``base_rate`` and the predicted probability ``error_chance``.
        """
        scored = features.select(
            "*",
            *aliased_columns(
                base_rate=f"{self.base_rate}D", error_chance=f"{self.base_rate}D"
            ),
        )
        smoothed_rate = expr(
            f"coalesce((errors + {_PRIOR_HITS} * error_chance) / (hits + {_PRIOR_HITS}), error_chance)"
        )
        for level in _LEVELS:
            level_counts = self.counts.filter(f"level = '{level}'").selectExpr(
                f"key AS {level}", "hits", "errors"
            )
            joined = join_lookup(scored, level_counts, [level], "left")
            scored = joined.withColumn("error_chance", smoothed_rate).drop(
                level, "hits", "errors"
            )
        return scored.select("line_id", "is_error", "base_rate", "error_chance")


def score_recent_hits(hits: DataFrame, model_dir: str) -> DataFrame:
    """Score the last ``TEST_DAYS`` days with a model trained on earlier days, and save it with its test metrics."""
    with scratch_tables(hits.sparkSession) as materialize:
        features = materialize(build_request_features(hits))
        (max_date,) = features.selectExpr("max(log_date)").first()
        is_test = col("log_date") > date_sub(lit(max_date), TEST_DAYS)
        model = ErrorModel.train(features.filter(~is_test), model_dir)
        scored = checkpoint(model.score(features.filter(is_test)))

    mse_columns = aliased_columns(
        model_squared_error="avg(pow(error_chance - double(is_error), 2))",
        base_rate_squared_error="avg(pow(base_rate - double(is_error), 2))",
    )
    metrics = scored.agg(*mse_columns).first().asDict()
    save_json(hits.sparkSession, model_dir, "quality", metrics)
    logger.info("Saved the error model to %s; on the test days: %s", model_dir, metrics)
    return scored


def score_hits(hits: DataFrame, model_dir: str) -> DataFrame:
    """Predict each hit's ``error_chance`` using a saved model."""
    return ErrorModel.load(hits.sparkSession, model_dir).score(
        build_request_features(hits)
    )
