"""Bookings: line-ups stored as a whole or not at all, and artists due in two places on one day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_lineups(bookings: DataFrame, activities: DataFrame, artists: DataFrame) -> DataFrame:
    """Per activity the bookings that break a rule, by rule, and whether its line-up is accepted.

    Bookings are counted per activity and artist first, so a long line-up
    reaches the per-activity step as one row per artist.
    """
    bad_fee = F.col("fee").isNull() | (F.col("fee") <= 0)
    per_artist = (bookings.groupBy("activity_id", "artist_id")
                  .agg(F.count(F.lit(1)).alias("n"), F.count_if(bad_fee).alias("bad")))
    known = artists.select("artist_id").distinct().withColumn("_known", F.lit(True))
    lineups = (per_artist.join(known, "artist_id", "left").groupBy("activity_id")
               .agg(F.sum("n").alias("bookings"), F.sum("bad").alias("bad_fees"),
                    F.sum(F.when(F.col("_known").isNull(), F.col("n")).otherwise(0)).alias("unknown_artists"),
                    F.count_if(F.col("artist_id").isNotNull() & (F.col("n") > 1)).alias("repeated_artists")))
    listed = activities.select("activity_id").distinct().withColumn("_listed", F.lit(True))
    failures = F.col("bad_fees") + F.col("unknown_artists") + F.col("repeated_artists")
    return (lineups.join(listed, "activity_id", "left")
            .select(*lineups.columns, (F.col("_listed").isNotNull() & (failures == 0)).alias("accepted")))


def artist_day_clashes(bookings: DataFrame, shows: DataFrame) -> DataFrame:
    """(artist_id, day, shows, venues) for every day on which an artist is due at two or more venues."""
    due = bookings.select("activity_id", "artist_id").distinct()
    dated = shows.select("activity_id", "show_id", "venue_id", F.to_date("starts_at").alias("day"))
    return (due.join(dated, "activity_id").groupBy("artist_id", "day")
            .agg(F.count_distinct("show_id").alias("shows"), F.count_distinct("venue_id").alias("venues"))
            .where("venues >= 2"))
