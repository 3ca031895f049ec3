"""How deep each member of a network sits among members who are all well linked to each other."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Members are few if there are this many times as many in all.
FEW = 4


def core_numbers(members: DataFrame, links: DataFrame, work_dir: str) -> DataFrame:
    """(id, links, core) of every member (id), from distinct links (id, other) given in both directions.

    core is the largest k for which the member belongs to a group whose
    members each have k links within it.  It is found from above: everyone
    starts with the number of their links, and in each round keeps the largest
    k for which k of their neighbours still have k or more.  Nothing changes
    any more once the cores are reached.  Neighbours are counted by their
    number before they are brought together, so a member with very many links
    isn't one large group.  Each round is written to ``work_dir``.

    Rounds work on numbered members, as names would be most of what they move.
    Once few members change, only those are counted again for whom a neighbour
    fell below their own number.
    """
    spark = members.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{work_dir}/{name}")
        return spark.read.schema(df.schema).parquet(f"{work_dir}/{name}")

    names = stored(members.select("id", F.monotonically_increasing_id().alias("n")), "members")
    numbered = (links.join(names, "id").select(F.col("n").alias("a"), F.col("other").alias("id"))
                .join(names, "id").select("a", F.col("n").alias("b")))
    # Links of one member lie together, so that most of the counting is done before a shuffle.
    links = stored(numbered.repartition("a").sortWithinPartitions("a"), "links")
    first = names.select(F.col("n").alias("a")).join(links.groupBy("a").agg(F.count(F.lit(1)).alias("links")), "a", "left").fillna(0, ["links"])
    state = stored(first.select("a", "links", F.col("links").alias("core"), F.lit(None).cast("long").alias("was")), "round=0")
    at_least, total = Window.partitionBy("a").orderBy(F.desc("theirs")), None
    for number in count(1):
        counted = links
        if total is not None:
            fallen = state.where("core < was")
            changed = fallen.count()
            if not changed:                     # numbers only ever fall
                return names.join(state.withColumnRenamed("a", "n"), "n").select("id", "links", "core")
            if changed * FEW < total:
                near = (links.join(fallen.select(F.col("a").alias("b"), "was", F.col("core").alias("now")), "b")
                        .groupBy("a").agg(F.max("was").alias("high"), F.min("now").alias("low")))
                counted = links.join(near.join(state, "a").where("high >= core and low < core").select("a"), "a", "left_semi")
        else:
            total = state.count()
        kept = (counted.join(state.select(F.col("a").alias("b"), F.col("core").alias("theirs")), "b")
                .groupBy("a", "theirs").agg(F.count(F.lit(1)).alias("n")).withColumn("n", F.sum("n").over(at_least))
                .groupBy("a").agg(F.max(F.least("theirs", "n")).alias("kept")))
        state = stored(state.join(kept, "a", "left").select("a", "links", F.coalesce("kept", "core").alias("core"), F.col("core").alias("was")),
                       f"round={number}")
