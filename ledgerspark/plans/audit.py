"""Run audit log.

Each executed step appends one record: a unique id, the wall-clock start and
end of the step's own work, a message naming the step and its target, and
on failure the engine's SQLSTATE and message. The record is written by its
own append, independent of the step's writes, so a failed step is logged
even though its output is not kept; the error is then re-raised.
"""

from __future__ import annotations

import contextlib
import datetime as _dt
import uuid

from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

AUDIT_SCHEMA = ("log_id string, log_start_time timestamp, log_end_time timestamp, "
                "log_message string, log_err_code string, log_err_msg string")


def _now() -> _dt.datetime:
    return _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)


def _error_code(exc: BaseException) -> str:
    if isinstance(exc, PySparkException):
        state = exc.getSqlState()
        if state:
            return state
        cond = exc.getCondition() if hasattr(exc, "getCondition") else None
        if cond:
            return cond
    return type(exc).__name__


def write_record(spark: SparkSession, audit_path: str, start, end, message: str,
                 err_code: str | None = None, err_msg: str | None = None) -> None:
    from ledgerspark.plans.storage import one_row

    row = (uuid.uuid4().hex, start, end, message, err_code, err_msg)
    one_row(spark, AUDIT_SCHEMA, row).write.mode("append").parquet(audit_path)


@contextlib.contextmanager
def audited(spark: SparkSession, audit_path: str, message: str):
    """Time the enclosed step and append its audit record; failures are logged and re-raised."""
    start = _now()
    try:
        yield
    except Exception as exc:
        write_record(spark, audit_path, start, _now(), message, _error_code(exc), str(exc))
        raise
    write_record(spark, audit_path, start, _now(), message)


def read_log(spark: SparkSession, audit_path: str):
    return spark.read.schema(AUDIT_SCHEMA).parquet(audit_path)
