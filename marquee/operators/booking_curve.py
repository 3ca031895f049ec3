"""How each show filled up: seats taken and given back, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def seat_times(pairs: DataFrame, requests: DataFrame, cancellations: DataFrame) -> DataFrame:
    """(show_id, attendee_id, taken_at, returned_at) of admitted pairs.

    A pair's seat is taken by its first request, and given back by the first
    cancellation after that; returned_at is null while there is none.
    """
    key = ["show_id", "attendee_id"]
    asked = requests.groupBy(*key).agg(F.min_by("requested_at", "request_id").alias("taken_at"))
    seats = pairs.join(asked, key)
    returned = (seats.join(cancellations.select(*key, "cancelled_at"), key).where("cancelled_at > taken_at")
                .groupBy(*key).agg(F.min("cancelled_at").alias("returned_at")))
    return seats.join(returned, key, "left")


def booking_curve(seats: DataFrame) -> DataFrame:
    """(show_id, day, taken, returned, held, peak) for every day on which a show's seats changed.

    held counts the seats at the end of the day, peak the most at any moment
    so far.  Moments are swept one day of one show at a time, and the days of
    a show are then added up; so a very popular show is spread over tasks.
    """
    moves = seats.select("show_id", F.explode(F.array(
        F.struct(F.col("taken_at").alias("at"), F.lit(1).alias("taken"), F.lit(0).alias("returned")),
        F.struct(F.col("returned_at").alias("at"), F.lit(0).alias("taken"), F.lit(1).alias("returned")))).alias("move"))
    moments = (moves.select("show_id", "move.*").where("at is not null").groupBy("show_id", "at")
               .agg(F.sum("taken").alias("taken"), F.sum("returned").alias("returned")).withColumn("day", F.to_date("at")))
    in_day = Window.partitionBy("show_id", "day").orderBy("at")
    days = (moments.withColumn("gain", F.sum(F.col("taken") - F.col("returned")).over(in_day)).groupBy("show_id", "day")
            .agg(F.sum("taken").alias("taken"), F.sum("returned").alias("returned"), F.max("gain").alias("gain")))
    so_far = Window.partitionBy("show_id").orderBy("day")
    held = F.sum(F.col("taken") - F.col("returned")).over(so_far)
    return (days.withColumn("held", held).withColumn("most", F.col("held") - F.col("taken") + F.col("returned") + F.col("gain"))
            .withColumn("peak", F.greatest(F.max("most").over(so_far), F.lit(0)))
            .select("show_id", "day", "taken", "returned", "held", "peak"))
