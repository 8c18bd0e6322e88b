"""Entry points for the machine learning jobs. Each takes a SparkSession and a data directory.

Models are saved to new directories under the session's shared directory; their paths and metrics are logged.
"""

from pyspark.sql import DataFrame, SparkSession

from tilltrail.models.anomalies import detect_client_anomalies
from tilltrail.models.errors import score_recent_hits
from tilltrail.models.forecast import forecast_monthly_sales
from tilltrail.models.robots import classify_robots
from tilltrail.models.segments import segment_clients
from tilltrail.operators.logs.queries import load_hits, load_requests
from tilltrail.operators.sales.queries import load_clean_sales
from tilltrail.sources.folders import generate_work_path
from tilltrail.sources.tables import read_table


def sales_monthly_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a six-month forecast for each city alongside actual sales."""
    return forecast_monthly_sales(load_clean_sales(spark, data_dir))


def log_robot_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each client's probability of being a robot, using staff reviews as training labels."""
    reviews = read_table(spark, data_dir, "robot_reviews")
    return classify_robots(
        load_hits(spark, data_dir), reviews, generate_work_path(spark, "robot-model")
    )


def log_error_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the error probability of the last week's hits, using a model trained on earlier hits."""
    return score_recent_hits(
        load_hits(spark, data_dir), generate_work_path(spark, "error-model")
    )


def log_client_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster clients into five behavioural segments."""
    return segment_clients(load_requests(spark, data_dir))


def log_client_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's ten most anomalous clients."""
    return detect_client_anomalies(load_hits(spark, data_dir))
