"""Every job matches its reference SQL query on sample, messy and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from tillbook import Warehouse
from tillbook.catalog import all_jobs
from tillbook.scratch import checkpoint

JOBS = all_jobs()

SETUPS = {
    "sample": ("spark", "sample_dir"),
    "messy": ("spark", "messy_dir"),
    "messy_as_if_large": ("large_spark", "messy_dir"),
    "empty": ("spark", "empty_dir"),
}


def assert_valid_plan(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not [
        node for node in ("Cartesian", "NestedLoop", "EvalPython") if node in plan
    ]
    return df


@pytest.fixture(scope="module")
def inspected_writes(spark):
    """Validate the plan of every written or checkpointed DataFrame, not just the final result."""
    df_class = type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    original_write = df_class.write.fget
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            df_class,
            "checkpoint",
            lambda df: original_checkpoint(assert_valid_plan(df)),
        )
        patch.setattr(
            df_class,
            "write",
            property(lambda df: original_write(assert_valid_plan(df))),
        )
        yield


@pytest.fixture(scope="module", params=SETUPS)
def runs(request, inspected_writes):
    """Run the selected jobs in a thread pool; yield the data directory and futures by job name."""
    spark, data_dir = map(request.getfixturevalue, SETUPS[request.param])
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "runs" in item.fixturenames and item.callspec.params["runs"] == request.param
    ]

    def run_job(name):
        return assert_valid_plan(JOBS[name](spark, data_dir)).toArrow()

    pool = ThreadPoolExecutor(4)
    yield data_dir, {name: pool.submit(run_job, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


def test_cross_join_is_detected_on_write_and_checkpoint(spark, inspected_writes):
    for materialize in (checkpoint, Warehouse(spark)["pairs"].replace):
        with pytest.raises(AssertionError):
            materialize(spark.range(2).crossJoin(spark.range(2).toDF("other")))
