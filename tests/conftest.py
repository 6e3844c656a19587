import os
import re

import pytest

from tests.awkward import generate_edge_case_tables
from tests.support import write_tables
from trolleyline.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Mount the test directories through ViewFs to get a second file system that needs no server.
        "spark.hadoop.fs.viewfs.mounttable.tests.link./mount": tmp_path_factory.getbasetemp().as_uri(),
        "spark.sql.shuffle.partitions": "4",
        "spark.ui.showConsoleProgress": "false",
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "2g",
        # Tests run many small plans once each, so skip full JIT compilation and verbose plan descriptions.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.ui.explainMode": "simple",
        # Use a large, fractional-hour UTC offset to verify that results do not depend on the time zone.
        "spark.sql.session.timeZone": "Pacific/Chatham",
    }
    session = build_session("local[4]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir():
    """Return the directory of realistic sample tables, which are large enough to train the models."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def larger_dir():
    """Return the directory of a dataset with ten times as many rows and a vocabulary of thousands of words."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def mounted(tmp_path_factory):
    """Return a function that maps a test directory to its ViewFs URI."""
    return (
        lambda path: f"viewfs://tests/mount/{os.path.relpath(path, tmp_path_factory.getbasetemp())}"
    )


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def row_counts(spark):
    """Return a function that lists a metric for each matching plan node run in this test, intermediate ones included."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def to_list(scala_seq):
        return [scala_seq.apply(i) for i in range(scala_seq.size())]

    def get_execution_ids():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return [
            execution.executionId()
            for execution in to_list(status_store.executionsList().takeRight(50))
        ]

    def get_metric_values(execution_id, node_type, metric_name):
        values = dict(
            re.findall(
                r"(\d+) -> ([\d,]+)",
                status_store.executionMetrics(execution_id).mkString("; "),
            )
        )
        nodes = (
            node
            for node in to_list(status_store.planGraph(execution_id).allNodes())
            if node_type in node.name()
        )
        for metric in (metric for node in nodes for metric in to_list(node.metrics())):
            if metric.name() == metric_name:
                yield int(values.get(str(metric.accumulatorId()), "0").replace(",", ""))

    baseline_id = max(get_execution_ids(), default=-1)
    return lambda *args: [
        value
        for execution_id in get_execution_ids()
        if execution_id > baseline_id
        for value in get_metric_values(execution_id, *args)
    ]


@pytest.fixture
def largest_join(row_counts):
    """Return a function that reports the largest output row count of any join in this test, intermediate ones included."""
    return lambda: max(row_counts("Join", "number of output rows"))


@pytest.fixture
def shuffles(row_counts):
    """Return a function that lists the number of records written by each shuffle in this test."""
    return lambda: row_counts("Exchange", "shuffle records written")


@pytest.fixture
def tables(spark, tmp_path):
    """Return a function that writes the given input tables and returns their directory."""
    return lambda **rows_by_table: write_tables(tmp_path / "tables", **rows_by_table)
