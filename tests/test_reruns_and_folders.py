"""Tables stored as folders, jobs started again, the caller's session settings, and page and id edge cases."""

import os
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from marquee.functions.html import page_fields
from marquee.operators.integrity import dense_numbers
from marquee.operators.pages import page_fields as parsed_pages
from marquee.plans import events, streams
from marquee.sources.tables import read_table
from tests.helpers import rows_of


@pytest.fixture()
def folder_tables(spark, small_dir, scratch) -> str:
    """The event tables, each written by Spark as a folder of several files."""
    for name in ("attendance", "shows", "venues", "attendees"):
        read_table(spark, small_dir, name).repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_streams_read_tables_stored_as_folders(spark, small_dir, folder_tables):
    admitted = rows_of(streams.attendance_admission_stream(spark, folder_tables))
    assert admitted == rows_of(events.run_attendance_admission(spark, small_dir)) and admitted
    rates = rows_of(streams.request_rate_stream(spark, folder_tables))
    assert rates == rows_of(streams.request_rate_stream(spark, small_dir)) and rates
    with pytest.raises(Exception, match="FileNotFound|does not exist"):
        streams.request_rate_stream(spark, f"{folder_tables}/nowhere")


def test_admission_continues_after_its_decisions(spark, small_dir, scratch):
    out, again = f"{scratch}/one", f"{scratch}/two"
    first = rows_of(events.run_attendance_admission(spark, small_dir, out))
    os.makedirs(again)
    os.symlink(f"{out}/decisions", f"{again}/decisions")     # as if the run had stopped here
    assert rows_of(events.run_attendance_admission(spark, small_dir, again)) == first
    for table in ("attendance", "sold_out"):
        assert rows_of(spark.read.parquet(f"{again}/{table}")) == rows_of(spark.read.parquet(f"{out}/{table}"))
    assert rows_of(events.run_attendance_admission(spark, small_dir, out)) == first


def test_admission_may_admit_nobody(spark, folder_tables, scratch):
    full = f"{folder_tables}/full"
    read_table(spark, folder_tables, "venues").withColumn("capacity", F.lit(0)).write.parquet(f"{full}/venues.parquet")
    for name in ("attendance", "shows", "attendees"):
        os.symlink(f"{folder_tables}/{name}.parquet", f"{full}/{name}.parquet")
    assert events.run_attendance_admission(spark, full, f"{scratch}/out").where("admitted").count() == 0
    assert spark.read.parquet(f"{scratch}/out/attendance").count() == 0


def test_submitted_settings_are_kept():
    code = ("from marquee.session import build_session; s = build_session(); "
            "print('GOT', s.sparkContext.master, s.conf.get('spark.sql.shuffle.partitions'))")
    env = os.environ | {"PYSPARK_SUBMIT_ARGS": "--master local[2] --conf spark.sql.shuffle.partitions=50 pyspark-shell"}
    env = {k: v for k, v in env.items() if not k.startswith("PYSPARK_GATEWAY")}
    said = subprocess.run([sys.executable, "-c", code], env=env, capture_output=True, text=True, timeout=120,
                          cwd=Path(__file__).resolve().parents[1]).stdout
    assert "GOT local[2] 50" in said


def test_dense_numbers_with_a_column_outside_the_order(spark):
    rows = spark.range(0, 300_000, 1, 8).select((F.col("id") % 1000).alias("k"), F.col("id").alias("other"))
    got = dense_numbers(rows, [F.col("k")]).agg(
        F.countDistinct("new_id"), F.min("new_id"), F.max("new_id"), F.countDistinct("other")).first()
    assert tuple(got) == (300_000, 1, 300_000, 300_000)


def test_unclosed_cast_links_keep_their_names():
    page = '<li><a class="cast-name">X</li><li><a class="cast-name">Y</a></li><a class="cast-name">Z'
    assert page_fields(page)["cast"] == ["X", "Y", "Z"]


def test_large_budgets_are_exact_or_missing(spark):
    page = '<b>Budget</b><span class="detail-value">${} (estimated)</span>'
    rows = [(1, "a", page.format("9,007,199,254,740,993")), (2, "b", "<p>none</p>"), (3, "c", page.format("9" * 20))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    assert {r.page_id: r.budget for r in parsed_pages(pages).collect()} == {1: 9007199254740993, 2: None, 3: None}
