"""At-risk episodes of made-up customers whose messages are dealt over several tasks."""

import re
from datetime import datetime

from shoplens.plans import customer_upkeep


def test_episodes_are_whole_however_many_tasks_order_the_messages(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(customer_upkeep, "TASK_MESSAGES", 5)
    at = [datetime(2026, 7, 1, hour, minute) for hour in range(4) for minute in (5, 50)]
    # Customer 1 is at risk from the second to the sixth message, over three hours; customer 2 from the last one on.
    days = {1: [3, 40, 41, 42, 43, 44, 2, 3], 2: [1, 1, 1, 1, 1, 1, 1, 99]}
    rows = [(c, n, at[n], f"{c},Male,30,X,Gold,10.5,2,3.0,True,{d},Unsatisfied") for c, own in days.items() for n, d in enumerate(own)]
    messages = spark.createDataFrame(rows + rows[2:4], "msg_partition int, msg_offset bigint, msg_ts timestamp_ntz, value string")
    messages.withColumn("value", messages.value.cast("binary")).write.parquet(f"{tmp_path}/shopper_messages.parquet")
    found = customer_upkeep.at_risk_history(spark, str(tmp_path))
    assert {tuple(r) for r in found.collect()} == {(1, at[1], at[5], 5, at[6]), (2, at[7], at[7], 1, None)}
    assert "hashpartitioning(customer_id, hour, 4)" in re.sub(r"#\d+L?", "", found._jdf.queryExecution().executedPlan().toString())
