"""Requests and distinct requesters per show and hour, kept up to date from a stream.

Each micro-batch stores the requests that it is the first to bring, in
``seen``, and which of them are a person's first for that show and hour.  Only
stored requests of the hours that a batch covers are read back to tell, so
batches that arrive in order read little, and a late row or one delivered
again still finds its own hour.  Each batch then appends one delta row per
(show, hour) it touches, and every few batches the deltas are folded into a
compacted table.  The hourly table is the latest compaction plus the deltas
after it, summed per (show, hour): an upsert keyed on (show, hour), where a
late row simply adds to its own, older hour.  No row is ever dropped as too
late; the price is that every request is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.streaming.batches import committed_attempts, latest_attempt, new_attempt

DELTAS = "show_id bigint, hour timestamp_ntz, requests bigint, requesters bigint"
SEEN = "show_id bigint, hour timestamp_ntz, attendee_id bigint, request_id bigint, first_of_person boolean"
# Batches between two compactions of the hourly deltas and of the stored requests.
COMPACT_EVERY = 20


def _seen(spark: SparkSession, out_dir: str, before: int) -> tuple[DataFrame | None, DataFrame | None]:
    """Requests stored by batches below ``before``: those compacted, and those of the batches since."""
    folded = committed_attempts(spark, f"{out_dir}/seen_compacted", before=before)
    recent = committed_attempts(spark, f"{out_dir}/seen", after=max(folded, default=-1), before=before)
    old, new = (spark.read.schema(SEEN).parquet(*paths.values()) if paths else None for paths in (folded, recent))
    return old, new


def new_requests(batch: DataFrame, seen: list[DataFrame]) -> DataFrame:
    """The requests of ``batch`` that ``seen`` doesn't hold, once each, as ``seen`` stores them.

    ``first_of_person`` marks the first request of a person for a show and
    hour.  All of it happens within a show's hour, so rows are shuffled once.
    """
    hour = F.date_trunc("hour", F.col("requested_at")).cast("timestamp_ntz").alias("hour")
    rows = batch.select("show_id", hour, "attendee_id", "request_id", F.lit(False).alias("known"))
    if seen:
        span = rows.agg(F.min("hour").alias("first"), F.max("hour").alias("last")).first()
        for part in seen:
            rows = rows.unionByName(part.where(F.col("hour").between(F.lit(span["first"]), F.lit(span["last"])) | F.col("hour").isNull())
                                    .select("show_id", "hour", "attendee_id", "request_id", F.lit(True).alias("known")))
    person = Window.partitionBy("show_id", "hour", "attendee_id").orderBy(F.desc("known"), "request_id")
    return (rows.repartition("show_id", "hour").groupBy("show_id", "hour", "attendee_id", "request_id").agg(F.max("known").alias("known"))
            .withColumn("first_of_person", F.row_number().over(person) == 1).where(~F.col("known")).drop("known"))


def _summed(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy("show_id", "hour").agg(F.sum("requests").cast("bigint").alias("requests"),
                                                 F.sum("requesters").cast("bigint").alias("requesters"))


def _current(spark: SparkSession, out_dir: str, upto: int | None = None) -> DataFrame:
    """Hourly counts after batch ``upto`` (all committed batches if None).

    The latest compaction at or below ``upto`` holds the sum of every delta
    up to its batch; only the deltas after it are added on top.
    """
    before = None if upto is None else upto + 1
    base = latest_attempt(spark, f"{out_dir}/compacted", before)
    base_batch = base[0] if base else -1
    deltas = committed_attempts(spark, f"{out_dir}/deltas", after=base_batch, before=before)
    parts = [spark.read.schema(DELTAS).parquet(p) for _, p in sorted(deltas.items())]
    if base:
        parts.append(spark.read.schema(DELTAS).parquet(base[1]))
    if not parts:
        return spark.createDataFrame([], DELTAS)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return _summed(out)


def start_request_rate(requests: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True,
                       compact_every: int = COMPACT_EVERY):
    """Start the streaming hourly counts; returns the running ``StreamingQuery``.

    Every ``compact_every`` batches the deltas so far are folded into one
    compacted table, so reading the current counts never has to combine more
    than ``compact_every`` delta folders.  The requests stored since the last
    time are put together too, in order of their hours.
    """
    spark = requests.sparkSession

    def upsert(batch: DataFrame, batch_id: int) -> None:
        stored = new_attempt(f"{out_dir}/seen", batch_id)
        earlier = [part for part in _seen(spark, out_dir, batch_id) if part is not None]
        new_requests(batch, earlier).write.mode("errorifexists").parquet(stored)
        deltas = (spark.read.schema(SEEN).parquet(stored).groupBy("show_id", "hour")
                  .agg(F.count(F.lit(1)).alias("requests"), F.count_if("first_of_person").alias("requesters")))
        deltas.write.mode("errorifexists").parquet(new_attempt(f"{out_dir}/deltas", batch_id))
        if (batch_id + 1) % compact_every == 0:
            _current(spark, out_dir, batch_id).write.mode("errorifexists").parquet(
                new_attempt(f"{out_dir}/compacted", batch_id))
            _seen(spark, out_dir, batch_id + 1)[1].orderBy("hour").write.mode("errorifexists").parquet(
                new_attempt(f"{out_dir}/seen_compacted", batch_id))

    writer = requests.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def hourly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current (show_id, hour, requests, requesters) table."""
    return _current(spark, out_dir)
