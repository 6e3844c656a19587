import re
from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame

from tests.support import read_rows


@pytest.fixture(scope="session")
def sample_texts(sample_dir):
    """Return (doc_id, text) for each sample document."""
    return [(row["doc_id"], row["text"]) for row in read_rows(sample_dir, "documents")]


@pytest.fixture
def assert_native(spark):
    """Return a function that runs a job and checks every executed plan, including intermediate ones.

    No plan may contain a Python UDF, a Cartesian product or a nested loop join.
    """

    def get_executed_plans() -> dict[int, str]:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        execution_seq = (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .takeRight(100)
        )
        executions = (execution_seq.apply(i) for i in range(execution_seq.size()))
        return {
            execution.executionId(): execution.physicalPlanDescription()
            for execution in executions
        }

    def check_plans(job: Callable[[], DataFrame]) -> None:
        baseline_id = max(get_executed_plans(), default=-1)
        job().collect()
        plans = [
            plan
            for execution_id, plan in get_executed_plans().items()
            if execution_id > baseline_id
        ]
        assert len(plans) > 1
        assert not any(
            re.search("EvalPython|InPandas|InArrow|CartesianProduct|NestedLoop", plan)
            for plan in plans
        )

    return check_plans
