"""Record the physical plan of every query a job runs, including intermediate queries."""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

from pyspark.sql import SparkSession
from pyspark.sql.classic.dataframe import DataFrame

_PLAN_LOG_CONFIG_KEY = "adloom.tests.planLog"
_PLAN_LOGS: dict[str, list[str]] = defaultdict(list)


def create_plan_recording_session(
    spark: SparkSession,
) -> tuple[SparkSession, list[str]]:
    """Return a new session and its plan log, filled while ``plan_recording`` is active. Streaming queries inherit the log."""
    session = spark.newSession()
    log_id = uuid.uuid4().hex
    session.conf.set(_PLAN_LOG_CONFIG_KEY, log_id)
    return session, _PLAN_LOGS[log_id]


@contextmanager
def plan_recording() -> Iterator[None]:
    def with_recording(action):
        def wrapper(df, *args):
            if log_id := df.sparkSession.conf.get(_PLAN_LOG_CONFIG_KEY, None):
                _PLAN_LOGS[log_id].append(
                    df._jdf.queryExecution().sparkPlan().toString()
                )
            return action(df, *args)

        return wrapper

    actions = {
        name: with_recording(getattr(DataFrame, name))
        for name in ("collect", "count", "isEmpty", "toArrow")
    }
    with mock.patch.multiple(
        DataFrame, write=property(with_recording(DataFrame.write.fget)), **actions
    ):
        yield
