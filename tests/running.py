"""Helpers for running jobs in tests."""

from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow as pa
import pytest
from pyspark.sql import SparkSession

from epispark.operators.skew import BROADCAST_BYTES_SETTING, HOT_KEY_ROWS_SETTING
from epispark.plans.catalog import JOBS

# Force large-scale code paths on small tables by lowering the hot key threshold and disabling broadcast joins.
LARGE_SCALE_CONF = {
    HOT_KEY_ROWS_SETTING: "20",
    BROADCAST_BYTES_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def run_selected_jobs(
    request: pytest.FixtureRequest, spark: SparkSession, input_dir: str
) -> dict[str, Future[pa.Table]]:
    """Concurrently run the ``job`` of each selected test that uses the calling fixture."""
    selected_tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )

    def run_job(job: str) -> pa.Table:
        return JOBS[job](spark, input_dir).toArrow()

    with ThreadPoolExecutor(6) as pool:
        return {
            job: pool.submit(run_job, job)
            for job in (test.callspec.params["job"] for test in selected_tests)
        }
