"""Tests that task retries, such as those after executor loss, neither drop nor duplicate rows."""

import os
import sys
from functools import partial

import pandas as pd
from pyspark import TaskContext, cloudpickle
from tests.frames import FRIDAY, column, make_df, history

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def crash_on_first_attempt(graveyard):
    context = TaskContext.get()
    if context.attemptNumber() == 0:
        (graveyard / f"task-{context.taskAttemptId()}").touch()
        os._exit(1)


def pass_on_then_die(graveyard, batches):
    yield from batches
    crash_on_first_attempt(graveyard)


def download_or_crash(graveyard, ticker, start, end, interval):
    """Simulate a vendor download that crashes the task's first attempt for ticker ``T100``."""
    if ticker == "T100":
        crash_on_first_attempt(graveyard)
    return pd.DataFrame({"Close": [1.0]}, [FRIDAY])


def test_upsert_recovers_from_task_failures(spark, warehouse, tmp_path):
    table = warehouse.bars()
    table.upsert(make_df(spark, history("A", [1] * 60)))
    batch = make_df(spark, history("A", [2] * 55)).repartition(2, "date")
    assert (
        table.upsert(
            batch.mapInArrow(partial(pass_on_then_die, tmp_path), batch.schema)
        ).n_rows
        == 55
    )
    assert any(tmp_path.glob("task-*"))
    assert column(table.read(), "close") == [1] * 5 + [2] * 55
