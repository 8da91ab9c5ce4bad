import os
import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from pixelfold.operators import images, joins
from pixelfold.sources.results import ResultStore
from tests import odd_tables

OUTCOME_KEY = pytest.StashKey()


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = (
        SparkSession.builder.master("local[*, 2]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.default.parallelism", "8")
        .config("spark.driver.memory", "2g")
        # Test queries are too short to benefit from the JVM's optimising JIT compiler.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
        )
        .config("spark.sql.warehouse.dir", str(tmp_path_factory.mktemp("warehouse")))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        # Use a time zone with a 45-minute offset to expose code that assumes UTC.
        .config("spark.sql.session.timeZone", "Asia/Kathmandu")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


def get_supplied_data_dir(scale):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def tiny_dir():
    return get_supplied_data_dir("sf0.001")


@pytest.fixture(scope="session")
def small_dir():
    return get_supplied_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return odd_tables.write_tables(tmp_path_factory.mktemp("odd"), odd_tables.build())


@pytest.fixture(scope="session")
def five_folds_dir(tmp_path_factory):
    return odd_tables.write_tables(
        tmp_path_factory.mktemp("folds"), odd_tables.with_five_folds(odd_tables.build())
    )


@pytest.fixture(params=["small_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def results(spark, tmp_path):
    return ResultStore(spark, tmp_path / "results")


@pytest.fixture
def many_partitions(spark):
    """Simulate large inputs: disable partition coalescing and automatic broadcast joins, and shrink Arrow batches."""
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "17",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


@pytest.fixture
def queries_of_job(spark):
    """Provide a function that runs a job and returns Spark's SQL status store and the job's execution IDs."""
    store = spark._jsparkSession.sharedState().statusStore()

    def get_latest_execution_id():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return store.executionsList(store.executionsCount() - 1, 1).head().executionId()

    def run(job):
        spark.range(1).collect()
        baseline_id = get_latest_execution_id()
        job()
        return store, range(baseline_id + 1, get_latest_execution_id() + 1)

    return run


@pytest.fixture
def plans_of_job(queries_of_job, monkeypatch):
    """Provide a function that returns a job's final physical plans that reference ``content``.

    Broadcasting and repartitioning of small inputs are disabled.
    """
    monkeypatch.setattr(images, "spread", lambda scan, key: scan)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)

    def run(job):
        store, execution_ids = queries_of_job(job)
        plans = (
            store.execution(execution_id).get().physicalPlanDescription()
            for execution_id in execution_ids
        )
        return [plan for plan in plans if "content" in plan]

    return run


@pytest.fixture
def rows_scanned(spark, queries_of_job):
    """Provide a function that returns the non-zero row counts of a job's scans that read a given column."""
    as_java = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava

    def run(job, column):
        (store, execution_ids), counts = queries_of_job(job), []
        for execution_id in execution_ids:
            metric_values = dict(
                re.findall(
                    r"(\d+) -> ([\d,]*\d)",
                    store.executionMetrics(execution_id).toString(),
                )
            )
            for node in as_java(store.planGraph(execution_id).allNodes()):
                if node.name().startswith("Scan") and f"{column}#" in node.desc():
                    (row_metric,) = (
                        metric
                        for metric in as_java(node.metrics())
                        if metric.name() == "number of output rows"
                    )
                    counts.append(
                        int(
                            metric_values.get(
                                str(row_metric.accumulatorId()), "0"
                            ).replace(",", "")
                        )
                    )
        return list(filter(None, counts))

    return run


@pytest.fixture
def side_by_side(request):
    """Provide a function that runs a check on the test's ``name`` parameter.

    Small queries spend most of their time waiting, so the first case runs all selected cases concurrently.
    """

    def run(check):
        if OUTCOME_KEY not in request.node.stash:
            with ThreadPoolExecutor(6) as pool:
                for item in request.session.items:
                    if item.function is request.function:
                        item.stash[OUTCOME_KEY] = pool.submit(
                            check, item.callspec.params["name"]
                        )
        request.node.stash[OUTCOME_KEY].result()

    return run
