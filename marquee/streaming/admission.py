"""Admission run continuously over attendance requests read as a stream.

Requests arrive in arrival (request_id) order.  Spark's own streaming
deduplication on request_id drops a request delivered twice, across batches
too (its state lives in the checkpoint).  Each micro-batch is then decided by
the batch admission rule against the state left by earlier batches, which
each batch writes next to its decisions: the seats taken per show (one row
per show, carried forward batch by batch) and the admitted pairs, stored in
hash buckets so that a batch reads back only the buckets of its own pairs
rather than the whole history.  Because a batch's requests all arrive after
the earlier batches' ones, deciding batch by batch equals one pass over the
whole stream, late ``requested_at`` values included: they are placed by their
arrival, never dropped.  Each batch is written once, split into
``outcome=attendance`` (admitted rows, appended to the attendance table) and
``outcome=quarantine`` (refused rows with their reason), exactly once per
batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import admission
from marquee.session import is_folder, run_together
from marquee.sources.tables import SCHEMAS
from marquee.streaming.batches import (bucket_paths, latest_attempt, latest_committed, new_attempt, read_committed,
                                      read_committed_buckets)

DECISIONS = "request_id bigint, show_id bigint, attendee_id bigint, admitted boolean, reason string"
PAIRS = "show_id bigint, attendee_id bigint"
TAKEN = "show_id bigint, taken bigint"
# Admitted pairs are stored in this many hash buckets, so a batch reads back
# only the buckets its own pairs fall into.
PAIR_BUCKETS = 64
# Batches between two compactions of the admitted pairs.
COMPACT_EVERY = 20


def pair_bucket():
    return F.pmod(F.xxhash64("show_id", "attendee_id"), F.lit(PAIR_BUCKETS)).cast("int").alias("bucket")


def request_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                   files_per_batch: int | None = None) -> DataFrame:
    """Attendance requests of the Parquet files landing in ``source_dir``.

    A table stored as a folder can be given as ``source_dir`` itself.  Its
    files form one batch, in which requests are ordered by request_id;
    with ``files_per_batch``, files must land in arrival order.
    """
    reader = spark.readStream.schema(SCHEMAS["attendance"]).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def table_stream(spark: SparkSession, table: str) -> DataFrame:
    """The requests of a stored attendance table, a Parquet file or a folder of them; raises if there is none."""
    if is_folder(spark, table):
        return request_stream(spark, table)
    folder, _, name = table.rpartition("/")
    return request_stream(spark, folder or ".", name)


def prior_pairs(spark: SparkSession, out_dir: str, batch_id: int, buckets: list[int]) -> DataFrame:
    """Pairs admitted before ``batch_id`` that fall into ``buckets``.

    The latest compaction below the batch holds every pair up to its own
    batch; only the per-batch folders after it are added, so a batch reads at
    most ``COMPACT_EVERY`` batch folders however long the stream has run.
    """
    base = latest_attempt(spark, f"{out_dir}/pairs_compacted", before=batch_id)
    base_batch = base[0] if base else -1
    recent = read_committed_buckets(spark, f"{out_dir}/pairs", PAIRS, batch_id, buckets, after=base_batch)
    paths = bucket_paths(spark, base[1], buckets) if base else []
    return recent.unionByName(spark.read.schema(PAIRS).parquet(*paths)) if paths else recent


def _compact_pairs(spark: SparkSession, out_dir: str, batch_id: int) -> None:
    """Fold every pair admitted up to ``batch_id`` into one bucketed table."""
    everything = prior_pairs(spark, out_dir, batch_id + 1, list(range(PAIR_BUCKETS)))
    (everything.select("show_id", "attendee_id", pair_bucket()).repartition("bucket")
     .write.mode("errorifexists").partitionBy("bucket").parquet(new_attempt(f"{out_dir}/pairs_compacted", batch_id)))


def start_admission(requests: DataFrame, shows: DataFrame, venues: DataFrame, attendees: DataFrame,
                    out_dir: str, checkpoint: str, available_now: bool = True, compact_every: int = COMPACT_EVERY):
    """Start the streaming admission; returns the running ``StreamingQuery``.

    ``out_dir`` receives ``decisions/batch=<id>/attempt=<uuid>/outcome=...``;
    ``checkpoint`` holds progress and deduplication state.  Restarting with
    the same two folders resumes where the last run stopped.  Every
    ``compact_every`` batches the admitted pairs so far are folded into one
    bucketed table.
    """
    spark = requests.sparkSession
    shows = shows.select("show_id", "venue_id")
    venues = venues.select("venue_id", "capacity")
    attendees = attendees.select("attendee_id")

    def decide(batch: DataFrame, batch_id: int) -> None:
        # The batch feeds several actions; keep it once instead of re-running
        # the source scan and the deduplication state step for each.
        batch = batch.withColumn("bucket", pair_bucket()).persist()
        prior_taken = latest_committed(spark, f"{out_dir}/taken", TAKEN, before=batch_id)
        prior = {}
        if latest_attempt(spark, f"{out_dir}/taken", before=batch_id):
            buckets = sorted(r.bucket for r in batch.select("bucket").distinct().collect())
            earlier = prior_pairs(spark, out_dir, batch_id, buckets)
            prior = {"prior_admitted": earlier.select("show_id", "attendee_id"), "prior_taken": prior_taken}
        decided = admission.admit(batch.drop("bucket"), shows, venues, attendees, repeated=False, **prior)
        outcome = F.when(F.col("admitted"), F.lit("attendance")).otherwise(F.lit("quarantine")).alias("outcome")
        decisions = new_attempt(f"{out_dir}/decisions", batch_id)
        decided.select("*", outcome).write.mode("errorifexists").partitionBy("outcome").parquet(decisions)
        batch.unpersist()
        seated = spark.read.schema(DECISIONS + ", outcome string").parquet(decisions).filter("admitted")
        # One task per bucket, so each bucket folder gets one file per batch.
        pairs = seated.select("show_id", "attendee_id", pair_bucket()).repartition("bucket")
        counts = seated.groupBy("show_id").agg(F.count(F.lit(1)).alias("taken"))
        taken = prior_taken.unionByName(counts).groupBy("show_id").agg(F.sum("taken").alias("taken"))
        # Both read only the written decisions, so they run as concurrent jobs.
        run_together(lambda: pairs.write.mode("errorifexists").partitionBy("bucket")
                     .parquet(new_attempt(f"{out_dir}/pairs", batch_id)),
                     lambda: taken.write.mode("errorifexists").parquet(new_attempt(f"{out_dir}/taken", batch_id)))
        if (batch_id + 1) % compact_every == 0:
            _compact_pairs(spark, out_dir, batch_id)

    deduped = requests.select("request_id", "show_id", "attendee_id").dropDuplicates(["request_id"])
    writer = deduped.writeStream.foreachBatch(decide).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def admission_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every decided request so far (the committed batches)."""
    return attendance_table(spark, out_dir).unionByName(quarantine_table(spark, out_dir))


def attendance_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The admitted attendance appended so far."""
    return read_committed(spark, f"{out_dir}/decisions", DECISIONS, subfolder="outcome=attendance")


def quarantine_table(spark: SparkSession, out_dir: str) -> DataFrame:
    """The refused requests appended so far, with their reason."""
    return read_committed(spark, f"{out_dir}/decisions", DECISIONS, subfolder="outcome=quarantine")
