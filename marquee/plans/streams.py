"""Streaming jobs run to the end of the available input.

Both read ``attendance.parquet`` of ``tables_dir`` as a file stream, process
everything available (``availableNow``) and return the table the stream
maintains.  Passing the same ``out_dir`` and ``checkpoint`` again resumes a
stopped run; new files landing in the folder are picked up by the next run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.session import new_run_dir
from marquee.sources.tables import read_tables, table_path
from marquee.streaming import admission as adm
from marquee.streaming import request_rate as rr


def attendance_admission_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                checkpoint: str | None = None) -> DataFrame:
    """Seat admission over attendance read as a stream; the decided requests."""
    out_dir = out_dir or new_run_dir(spark, "attendance_admission_stream")
    checkpoint = checkpoint or f"{out_dir}/checkpoint"
    t = read_tables(spark, tables_dir, "shows", "venues", "attendees")
    requests = adm.table_stream(spark, table_path(tables_dir, "attendance"))
    adm.start_admission(requests, t["shows"], t["venues"], t["attendees"], out_dir, checkpoint).awaitTermination()
    return adm.admission_result(spark, out_dir)


def request_rate_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        checkpoint: str | None = None) -> DataFrame:
    """Requests and distinct requesters per show and hour, maintained from a stream."""
    out_dir = out_dir or new_run_dir(spark, "request_rate_stream")
    checkpoint = checkpoint or f"{out_dir}/checkpoint"
    requests = adm.table_stream(spark, table_path(tables_dir, "attendance"))
    rr.start_request_rate(requests, out_dir, checkpoint).awaitTermination()
    return rr.hourly_counts(spark, out_dir)


REQUEST_RATE_STREAM_SQL = """
SELECT show_id, date_trunc('hour', requested_at) AS hour, count(DISTINCT request_id) AS requests,
       count(DISTINCT attendee_id) AS requesters
FROM attendance GROUP BY 1, 2
"""
