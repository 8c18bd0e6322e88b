"""Measure the number of rows that Spark jobs shuffle and checkpoint."""

import uuid
from contextlib import contextmanager
from dataclasses import dataclass, field

import pytest
from pyspark.sql.classic.dataframe import DataFrame


@dataclass
class ExecutionMetrics:
    shuffled_rows: int = 0
    checkpoints: list = field(default_factory=list)

    @property
    def checkpointed_rows(self):
        return sum(df.count() for df in self.checkpoints)


@contextmanager
def measured(spark):
    """Yield metrics for the jobs this thread runs in the block. The metrics are complete only after the block exits."""
    sc = spark.sparkContext
    metrics = ExecutionMetrics()
    job_group_id = uuid.uuid4().hex
    original_checkpoint = DataFrame.checkpoint

    def checkpoint_spy(df):
        metrics.checkpoints.append(original_checkpoint(df))
        return metrics.checkpoints[-1]

    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        with pytest.MonkeyPatch.context() as monkeypatch:
            monkeypatch.setattr(DataFrame, "checkpoint", checkpoint_spy)
            yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    executed_stage_ids = [
        stage_id for stage_id in stage_ids if tracker.getStageInfo(stage_id)
    ]
    metrics.shuffled_rows = sum(
        status_store.lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in executed_stage_ids
    )
