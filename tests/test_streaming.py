"""Streaming jobs: batch-by-batch results equal the one-pass results, across restarts."""

import os
import time

from pyspark.sql import functions as F

from marquee.operators import admission
from marquee.sources.tables import read_tables
from marquee.streaming import admission as adm
from marquee.streaming import request_rate as rr
from tests.helpers import rows_of


def land(spark, requests, folder, lo, hi, name):
    """Write the requests with lo <= request_id < hi as one new file of ``folder``."""
    part = requests.filter((F.col("request_id") >= lo) & (F.col("request_id") < hi)).coalesce(1)
    part.write.parquet(f"{folder}/_{name}")
    written = [f for f in os.listdir(f"{folder}/_{name}") if f.endswith(".parquet")][0]
    os.rename(f"{folder}/_{name}/{written}", f"{folder}/{name}.parquet")
    time.sleep(1.1)


def test_admission_stream_resumes_and_equals_batch(spark, odd_dir, scratch):
    t = read_tables(spark, odd_dir, "attendance", "shows", "venues", "attendees")
    requests = t["attendance"]
    top = requests.agg(F.max("request_id")).first()[0] + 1
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    cuts = [0, top // 3, 2 * top // 3, top]
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    land(spark, requests, landing, cuts[0], cuts[1], "a")
    stream = adm.request_stream(spark, landing, files_per_batch=1)
    adm.start_admission(stream, t["shows"], t["venues"], t["attendees"], out, ckpt).awaitTermination()
    # The job stops here; more requests land, and the job is started again on the same folders.
    land(spark, requests, landing, cuts[1], cuts[2], "b")
    land(spark, requests, landing, cuts[2], cuts[3], "c")
    stream = adm.request_stream(spark, landing, files_per_batch=1)
    adm.start_admission(stream, t["shows"], t["venues"], t["attendees"], out, ckpt).awaitTermination()
    got = rows_of(adm.admission_result(spark, out))
    expected = rows_of(admission.admit(requests, t["shows"], t["venues"], t["attendees"]))
    assert got == expected


def test_request_rate_stream_counts_each_request_once(spark, odd_dir, scratch):
    requests = read_tables(spark, odd_dir, "attendance")["attendance"]
    top = requests.agg(F.max("request_id")).first()[0] + 1
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    land(spark, requests, landing, 0, top // 2, "a")
    land(spark, requests, landing, top // 4, 3 * top // 4, "b")
    rr.start_request_rate(adm.request_stream(spark, landing, files_per_batch=1), out, ckpt,
                          compact_every=2).awaitTermination()
    # The later file repeats everything: redelivered requests must not count again.
    land(spark, requests, landing, 0, top, "c")
    rr.start_request_rate(adm.request_stream(spark, landing, files_per_batch=1), out, ckpt,
                          compact_every=2).awaitTermination()
    assert os.path.isdir(f"{out}/compacted")
    got = rows_of(rr.hourly_counts(spark, out))
    hour = F.date_trunc("hour", "requested_at").cast("timestamp_ntz").alias("hour")
    expected = rows_of(requests.groupBy("show_id", hour).agg(F.count_distinct("request_id").alias("requests"),
                                                             F.count_distinct("attendee_id").alias("requesters")))
    assert got == expected


def test_request_rates_keep_no_row_in_streaming_state(spark, small_dir, scratch):
    requests = adm.table_stream(spark, f"{small_dir}/attendance.parquet")
    stream = rr.start_request_rate(requests, f"{scratch}/out", f"{scratch}/ckpt")
    stream.awaitTermination()
    assert not stream.lastProgress["stateOperators"]


def test_admission_stream_with_compacted_pairs_equals_batch(spark, odd_dir, scratch):
    t = read_tables(spark, odd_dir, "attendance", "shows", "venues", "attendees")
    requests = t["attendance"]
    top = requests.agg(F.max("request_id")).first()[0] + 1
    landing = f"{scratch}/landing"
    os.makedirs(landing)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    cuts = [0, top // 4, top // 2, 3 * top // 4, top]
    for name, lo, hi in zip("abc", cuts, cuts[1:]):
        land(spark, requests, landing, lo, hi, name)
    adm.start_admission(adm.request_stream(spark, landing, files_per_batch=1), t["shows"], t["venues"],
                        t["attendees"], out, ckpt, compact_every=2).awaitTermination()
    # A redelivery of the first half lands next to the last slice; the run
    # resumes and reads pairs from the compaction plus the batches after it.
    land(spark, requests, landing, cuts[0], cuts[2], "d")
    land(spark, requests, landing, cuts[3], cuts[4], "e")
    adm.start_admission(adm.request_stream(spark, landing, files_per_batch=1), t["shows"], t["venues"],
                        t["attendees"], out, ckpt, compact_every=2).awaitTermination()
    assert sorted(os.listdir(f"{out}/pairs_compacted")) == ["batch=1", "batch=3"]
    got = rows_of(adm.admission_result(spark, out))
    expected = rows_of(admission.admit(requests, t["shows"], t["venues"], t["attendees"]))
    assert got == expected
