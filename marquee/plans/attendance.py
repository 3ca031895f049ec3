"""Stored attendance that later requests and cancellations change show by show.

A store is a folder with the admitted pairs, in buckets of shows, and each
show's count.  An update adds a folder of its own with what it changed, and
reads only the buckets of shows that it touches; nothing stored is rewritten.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.operators import admission
from marquee.session import new_run_dir, write_once

BUCKETS = 256
PAIR = ["show_id", "attendee_id"]
_CHANGES = "show_id long, attendee_id long, added boolean, removed boolean, bucket int"
_COUNTS = "show_id long, attendees long"


def _bucket() -> Column:
    return F.pmod(F.xxhash64("show_id"), F.lit(BUCKETS)).cast("int")


def store(pairs: DataFrame, path: str) -> None:
    """Write admitted pairs and each show's count as a new store.

    Rows are dealt by range within a bucket, so a very popular show is
    written by several tasks.
    """
    rows = pairs.select(*PAIR).withColumn("bucket", _bucket())
    write_once(rows.repartitionByRange("bucket", *PAIR).sortWithinPartitions("bucket", *PAIR), f"{path}/pairs", "bucket")
    stored = pairs.sparkSession.read.schema("show_id long, attendee_id long, bucket int").parquet(f"{path}/pairs")
    write_once(stored.groupBy("show_id").agg(F.count(F.lit(1)).alias("attendees")), f"{path}/shows")


def _latest(spark: SparkSession, folders: list[str], table: str, schema: str, key: list[str]) -> DataFrame:
    """One row for each key, from the last of the updates that has it."""
    parts = [spark.read.schema(schema).parquet(f"{folder}/{table}").withColumn("_at", F.lit(at)) for at, folder in enumerate(folders)]
    rows = parts[0]
    for part in parts[1:]:
        rows = rows.unionByName(part)
    last = Window.partitionBy(*key).orderBy(F.desc("_at"))
    return rows if len(parts) == 1 else rows.withColumn("_n", F.row_number().over(last)).where("_n = 1").drop("_n")


def stored_pairs(spark: SparkSession, path: str, updates: list[str] | None = None, buckets: list[int] | None = None) -> DataFrame:
    """The pairs of a store after its updates, oldest first; of some buckets only, if given."""
    pairs = spark.read.schema("show_id long, attendee_id long, bucket int").parquet(f"{path}/pairs")
    chosen = F.lit(True) if buckets is None else F.col("bucket").isin(buckets)
    pairs = pairs.where(chosen).select(*PAIR)
    if not updates:
        return pairs
    changes = _latest(spark, updates, "changes", _CHANGES, PAIR).where(chosen)
    return pairs.join(changes, PAIR, "left_anti").unionByName(changes.where("not removed").select(*PAIR))


def stored_counts(spark: SparkSession, path: str, updates: list[str] | None = None) -> DataFrame:
    """Attendees of every show that ever had one: (show_id, attendees)."""
    return _latest(spark, [path, *(updates or [])], "shows", _COUNTS, ["show_id"]).select("show_id", "attendees")


def update(spark: SparkSession, path: str, requests: DataFrame, cancellations: DataFrame, shows: DataFrame, venues: DataFrame,
           attendees: DataFrame, updates: list[str] | None = None, out_dir: str | None = None) -> DataFrame:
    """Admit later requests to the seats that are left, then remove cancelled pairs, stored or new.

    ``updates`` are the folders of earlier updates, oldest first.  Writes
    below ``out_dir``: ``decisions`` (each request's verdict, refused ones with
    their reason), ``changes`` (pairs added or removed) and ``shows`` (the
    touched shows' new counts and flags).  A stopped run continues when
    started again with the same ``out_dir``.

    Returns, for every show that gained or lost a pair: its stored pairs,
    those added and removed (a pair admitted and then cancelled is in both),
    its attendees now, and whether they fill the venue (null if its capacity
    isn't known).
    """
    out_dir = out_dir or new_run_dir(spark, "attendance_update")
    named = requests.select(*PAIR).unionByName(cancellations.select(*PAIR)).distinct()
    touched = [row.bucket for row in named.select(_bucket().alias("bucket")).distinct().collect()]     # BUCKETS at most
    prior = stored_pairs(spark, path, updates, touched).join(named, PAIR, "left_semi")
    write_once(prior, f"{out_dir}/named")
    prior = spark.read.schema("show_id long, attendee_id long").parquet(f"{out_dir}/named")
    counts = stored_counts(spark, path, updates)
    decisions = admission.admit(requests, shows, venues, attendees, prior, prior_taken=counts.withColumnRenamed("attendees", "taken"))
    write_once(decisions, f"{out_dir}/decisions")
    decisions = spark.read.schema(decisions.schema).parquet(f"{out_dir}/decisions")

    gone = cancellations.select(*PAIR).distinct().withColumn("removed", F.lit(True))
    changes = (admission.admitted_pairs(decisions).withColumn("added", F.lit(True)).unionByName(prior.withColumn("added", F.lit(False)))
               .join(gone, PAIR, "left").withColumn("removed", F.coalesce("removed", F.lit(False))).where("added or removed")
               .withColumn("bucket", _bucket()))
    write_once(changes, f"{out_dir}/changes")
    changes = spark.read.schema(_CHANGES).parquet(f"{out_dir}/changes")
    capacity = shows.select("show_id", "venue_id").join(venues.select("venue_id", "capacity"), "venue_id", "left").drop("venue_id")
    result = (changes.groupBy("show_id").agg(F.count_if("added").alias("added"), F.count_if("removed").alias("removed"))
              .join(counts, "show_id", "left").join(capacity, "show_id", "left").withColumn("stored", F.coalesce("attendees", F.lit(0)))
              .withColumn("attendees", F.col("stored") + F.col("added") - F.col("removed"))
              .select("show_id", "stored", "added", "removed", "attendees", (F.col("attendees") == F.col("capacity")).alias("sold_out")))
    write_once(result, f"{out_dir}/shows")
    return spark.read.schema(result.schema).parquet(f"{out_dir}/shows")
