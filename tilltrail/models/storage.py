"""Saves and loads small model artifacts, such as coefficients and evaluation metrics, as JSON."""

import json
from typing import Any

from pyspark.sql import SparkSession

from tilltrail.sources.folders import Folder


def save_json(
    spark: SparkSession, model_dir: str, name: str, content: dict[str, Any]
) -> None:
    """Write ``name.json`` to the model directory. An existing file is never overwritten."""
    Folder(spark, model_dir).create_file(
        f"{name}.json", json.dumps(content, indent=2).encode()
    )


def load_json(spark: SparkSession, model_dir: str, name: str) -> dict[str, Any]:
    """Load a JSON artifact written by :func:`save_json`."""
    return json.loads(Folder(spark, model_dir).read_text(f"{name}.json"))
