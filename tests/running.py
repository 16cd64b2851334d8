"""Helpers to run small queries concurrently and capture the physical plan of each step."""

import uuid
from collections import defaultdict
from collections.abc import Callable, Hashable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from foliomill.plans.directory import all_queries
from tests.building import get_physical_plan, settings_applied

TASK_METRICS_BYTES = 10_000


class QueryResult(NamedTuple):
    """A query's output rows and the physical plans of its intermediate writes and final result."""

    rows: pa.Table
    plans: list[str]


def measure_result_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return its total task result size, excluding per-task metrics overhead."""
    sc, job_tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(job_tag)
    try:
        action()
    finally:
        sc.removeJobTag(job_tag)
    jvm_sc, tracker = sc._jsc.sc(), sc.statusTracker()
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, jvm_sc.statusTracker().getJobIdsForTag(job_tag))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    assert stage_ids
    stages = map(jvm_sc.statusStore().lastStageAttempt, stage_ids)
    return sum(
        max(0, s.resultSize() - TASK_METRICS_BYTES * s.numCompleteTasks())
        for s in stages
    )


class QueryRunner:
    """Run queries concurrently, each in its own Spark session. Small queries leave most cores idle,
    so the first case of a parametrized test submits the queries for all its selected cases.
    """

    def __init__(self, spark: SparkSession, monkeypatch: pytest.MonkeyPatch):
        self._spark = spark
        self._pool = ThreadPoolExecutor(4)
        self._runs = {}
        self._plans: dict[Hashable, list[str]] = defaultdict(list)
        original_write = DataFrameWriter.parquet

        def record_plan_and_write(writer, *args, **kwargs):
            if writer._spark in self._plans:
                self._plans[writer._spark].append(get_physical_plan(writer._df))
            return original_write(writer, *args, **kwargs)

        monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)

    def outcome(
        self,
        test_item: pytest.Function,
        get_data_dir: Callable[[str], str],
        settings: Mapping[str, str] | None = None,
    ) -> QueryResult:
        """Return the result of the query specified by the ``name`` parameter of ``test_item``."""
        for item in test_item.session.items:
            if item.function is test_item.function and item not in self._runs:
                query_name = item.callspec.params["name"]
                self._runs[item] = self._pool.submit(
                    self._run, query_name, get_data_dir(query_name), settings
                )
        return self._runs[test_item].result()

    def close(self) -> None:
        self._pool.shutdown(cancel_futures=True)

    def _run(
        self, query_name: str, data_dir: str, settings: Mapping[str, str] | None
    ) -> QueryResult:
        session = self._spark.newSession()
        plans = self._plans[session]
        with settings_applied(session, settings or {}):
            result_df = all_queries()[query_name](session, data_dir)
            plans.append(get_physical_plan(result_df))
            return QueryResult(result_df.toArrow(), plans)
