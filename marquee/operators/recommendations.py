"""Which activities share their audience, to recommend one to the attendees of another."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.session import new_run_dir

# Activities of one person that are handed on in one row.
BLOCK = 10_000
# Meetings of two activities in one person that a task counts; it holds fewer counts than that.
MEETINGS = 2_000_000


def similar_activities(pairs: DataFrame, shows: DataFrame, k: int = 5, block: int = BLOCK, meetings: int = MEETINGS) -> DataFrame:
    """The ``k`` activities whose audience overlaps most with each activity's own.

    ``pairs`` are the admitted (show_id, attendee_id).  similarity is the
    number of people in both audiences over those in either; ties go to the
    smaller id.  Activities that share nobody with another have no rows.

    Activities only meet through a person of both audiences, and a person of n
    activities makes them meet n*n times.  So it isn't meetings that are
    shuffled: the activities are dealt into as many parts as it takes to count
    about ``meetings`` in each, and a part gets every person's activities once,
    however many of that person's activities belong to it.
    """
    path = f"{new_run_dir(pairs.sparkSession, 'similar_activities')}/audience"
    (pairs.join(shows.select("show_id", "activity_id"), "show_id").where("activity_id is not null")
     .select("activity_id", "attendee_id").distinct().write.parquet(path))
    audience = pairs.sparkSession.read.parquet(path)
    total = audience.groupBy("attendee_id").count().agg(F.sum(F.col("count") * F.col("count"))).first()[0] or 0
    parts = -(-total // meetings) or 1
    sizes = audience.groupBy("activity_id").agg(F.count(F.lit(1)).alias("size"))
    people = (audience.join(sizes, "activity_id").repartition("attendee_id")
              .groupBy("attendee_id", F.pmod(F.xxhash64("activity_id"), F.lit(parts)).cast("int").alias("part"))
              .agg(F.sort_array(F.collect_list(F.struct("activity_id", "size"))).alias("own"))
              .groupBy("attendee_id").agg(F.collect_list(F.struct("part", "own")).alias("parts"))
              .withColumn("all", F.flatten("parts.own")))
    # Ids and sizes in arrays of their own take less room than an array of both.
    met = (people.select("parts", "all", F.explode(F.sequence(F.lit(1), F.size("all"), F.lit(block))).alias("start"))
           .select("parts", F.slice("all", F.col("start"), F.lit(block)).alias("others"))
           .select(F.explode("parts").alias("p"), F.col("others.activity_id").alias("others"), F.col("others.size").alias("sizes"))
           .select("p.part", F.col("p.own.activity_id").alias("own"), F.col("p.own.size").alias("own_sizes"), "others", "sizes")
           .repartitionById(parts, "part"))
    shared = (met.select("part", F.inline(F.arrays_zip("own", "own_sizes")).alias("activity_id", "size"), "others", "sizes")
              .select("part", "activity_id", "size", F.inline(F.arrays_zip("others", "sizes")).alias("other_activity_id", "other_size"))
              .where("activity_id != other_activity_id")
              .groupBy("part", "activity_id", "other_activity_id")
              .agg(F.count(F.lit(1)).alias("shared"), F.first(F.col("size") + F.col("other_size")).alias("sizes"))
              .withColumn("similarity", F.col("shared") / (F.col("sizes") - F.col("shared"))))
    best = Window.partitionBy("part", "activity_id").orderBy(F.desc("similarity"), "other_activity_id")
    return (shared.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("activity_id", "rank", "other_activity_id", "shared", "similarity"))
