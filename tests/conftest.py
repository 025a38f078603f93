"""Shared Spark session and test data fixtures."""

import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from tests.messy import generate_messy_tables
from tests.support import write_tables
from tillbook import build_session
from tillbook.operators.joins import HOT_KEY_SETTING
from tillbook.sources import stored_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.ui.showConsoleProgress": "false",
        # The suite runs thousands of tiny queries: enlarge the codegen cache and limit UI history.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.ui.retainedExecutions": "20",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def large_spark(spark):
    """Return a session that simulates large tables: no auto-broadcast, low hot-key threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set(HOT_KEY_SETTING, "20")
    return session


@pytest.fixture(scope="session")
def sample_root():
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample_dir(sample_root):
    return str(sample_root / "sf0.001")


@pytest.fixture(scope="session")
def messy_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("messy"), **generate_messy_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "warehouse")


@pytest.fixture
def stop_at(monkeypatch):
    """Return a context manager that fails a load after its files are written but before commit."""

    @contextmanager
    def inject_failure(table: str, load: int = 1):
        original_touch = stored_table.touch

        def touch_or_fail(spark, path):
            if f"/{table}/{load:06d}-" in path:
                raise RuntimeError("stopped for the test")
            original_touch(spark, path)

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped for the test"
        ):
            patch.setattr(stored_table, "touch", touch_or_fail)
            yield

    return inject_failure


@pytest.fixture
def shuffled_rows():
    """Return a function that executes a DataFrame and lists each shuffle's written row count."""

    def get_shuffle_counts(plan) -> list[int]:
        if plan.nodeName() == "AdaptiveSparkPlan":
            return get_shuffle_counts(plan.executedPlan())
        if plan.nodeName().endswith("QueryStage"):
            return get_shuffle_counts(plan.plan())
        metric = plan.metrics().get("shuffleRecordsWritten")
        children = plan.children()
        child_counts = [
            count
            for n in range(children.size())
            for count in get_shuffle_counts(children.apply(n))
        ]
        return child_counts + ([metric.get().value()] if metric.isDefined() else [])

    def measure_shuffles(df) -> list[int]:
        df.collect()
        return get_shuffle_counts(df._jdf.queryExecution().executedPlan())

    return measure_shuffles
