import pytest

from bellwright.llm.components import EDGES_PER_TASK_SETTING
from bellwright.llm.staging import BROADCAST_BYTES_SETTING
from bellwright.operators.hot_keys import SEGMENT_ROWS_SETTING
from bellwright.session import changed_settings

# These low thresholds force small test tables to use the query plans meant for large inputs.
LARGE_INPUT_CONF = {
    BROADCAST_BYTES_SETTING: "1",
    EDGES_PER_TASK_SETTING: "1",
    SEGMENT_ROWS_SETTING: "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
}


@pytest.fixture(params=[{}, LARGE_INPUT_CONF], ids=["small", "as_if_huge"])
def either_plan(spark, request):
    with changed_settings(spark, request.param):
        yield
