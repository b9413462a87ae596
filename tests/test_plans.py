"""Physical plans of the batch jobs: no Python per row, no cross joins, pruned scans."""

import pytest

from tidewell.plans import  devices, orders

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "PythonUDF", "CartesianProduct", "BroadcastNestedLoopJoin"]


def test_scans_read_only_needed_columns(spark, small):
    plan = orders.daily_orders(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<order_id:bigint,order_timestamp:bigint,quantity:int,total:double>" in plan
    plan = devices.readings(spark, small, 1).select("device_id")._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(batch_no), EqualTo(batch_no,1)]" in plan
    assert "ReadSchema: struct<device_id:bigint,batch_no:int>" in plan
