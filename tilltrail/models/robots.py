"""Bot detection using logistic regression on behaviour features, with staff verdicts as labels."""

import logging
import math
from dataclasses import asdict, dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array

from tilltrail.functions.columns import aliased_columns
from tilltrail.models.behaviour import FEATURES, build_behaviour_features
from tilltrail.models.storage import load_json, save_json
from tilltrail.plans.lineage import checkpoint

TEST_DAYS = 7

# Some verdicts are wrong, so regularise to avoid overfitting to label noise.
_REGULARISATION = 0.02

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RobotModel:
    """Models the log-odds that a client is a robot as a linear function of its behaviour features."""

    intercept: float
    weights: dict[str, float]

    @classmethod
    def fit(cls, clients: DataFrame) -> "RobotModel":
        """Fit on client features labelled by ``verdict``. Use an intercept-only model if either class is missing."""
        robot_count, human_count = clients.selectExpr(
            "count_if(verdict)", "count_if(NOT verdict)"
        ).first()
        if not robot_count or not human_count:
            return cls(math.log((robot_count + 1) / (human_count + 1)), {})
        features = array_to_vector(array(*FEATURES)).alias("features")
        training_data = clients.select(
            features, *aliased_columns(label="double(verdict)")
        )
        lr_model = LogisticRegression(regParam=_REGULARISATION).fit(training_data)
        return cls(
            lr_model.intercept,
            dict(zip(FEATURES, lr_model.coefficients.toArray().tolist())),
        )

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "RobotModel":
        """Load a saved model."""
        return cls(**load_json(spark, model_dir, "model"))

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the model for scoring later logs."""
        save_json(spark, model_dir, "model", asdict(self))

    def score(self, clients: DataFrame) -> DataFrame:
        """Add ``robot_score`` (0 to 1) to the output of :func:`~tilltrail.models.behaviour.build_behaviour_features`."""
        terms = [
            f"{self.intercept}D",
            *(f"{weight}D * {feature}" for feature, weight in self.weights.items()),
        ]
        return clients.select(
            "*", *aliased_columns(robot_score=f"1 / (1 + exp(-({' + '.join(terms)})))")
        )


def get_latest_verdicts(reviews: DataFrame) -> DataFrame:
    """Return each client's latest non-null ``verdict`` (robot on a tie). The last week forms the ``test`` split."""
    latest_review_agg = aliased_columns(latest="max(struct(reviewed_at, is_robot))")
    latest_reviews = (
        reviews.filter("is_robot IS NOT NULL").groupBy("ip").agg(*latest_review_agg)
    )
    split_expr = (
        f"if(latest.reviewed_at > newest - INTERVAL {TEST_DAYS} DAYS, 'test', 'train')"
    )
    with_max_review_time = latest_reviews.withColumn(
        "newest", reviews.select(F.max("reviewed_at")).scalar()
    )
    return with_max_review_time.select(
        "ip", *aliased_columns(verdict="latest.is_robot", split=split_expr)
    )


def classify_robots(hits: DataFrame, reviews: DataFrame, model_dir: str) -> DataFrame:
    """Train on the ``train`` split, score every client, and save the model with its ``test`` split metrics."""
    clients = checkpoint(
        build_behaviour_features(hits, ["ip"])
        .join(get_latest_verdicts(reviews), "ip", "left")
        .fillna({"split": "unreviewed"})
    )
    model = RobotModel.fit(clients.filter("split = 'train'"))
    scored = model.score(clients).select("ip", "verdict", "split", "robot_score")

    metrics = _evaluate_auc(scored.filter("split = 'test'"))
    model.save(hits.sparkSession, model_dir)
    save_json(hits.sparkSession, model_dir, "quality", metrics)
    logger.info(
        "Saved the robot model to %s; on the test clients: %s", model_dir, metrics
    )
    return scored


def score_clients(hits: DataFrame, model_dir: str) -> DataFrame:
    """Predict each client's ``robot_score`` using a saved model."""
    return (
        RobotModel.load(hits.sparkSession, model_dir)
        .score(build_behaviour_features(hits, ["ip"]))
        .select("ip", "robot_score")
    )


def _evaluate_auc(scored: DataFrame) -> dict[str, float | None]:
    """Return the class counts and ROC AUC. The AUC is ``None`` unless both classes are present."""
    robot_count, human_count = scored.selectExpr(
        "count_if(verdict)", "count_if(NOT verdict)"
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="robot_score")
    labelled = scored.selectExpr("robot_score", "double(verdict) AS label")
    return {
        "robots": robot_count,
        "people": human_count,
        "auc": evaluator.evaluate(labelled) if robot_count and human_count else None,
    }
