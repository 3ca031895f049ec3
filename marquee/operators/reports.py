"""The event reports: attendance, fees, revenue and the per-show balance.

``pairs`` is always the attendance table after its rules have run, that is
the admitted (show_id, attendee_id) pairs of ``admission.admit``.  Every
report aggregates the big side (attendance, bookings) down to one row per key
*before* joining it to a dimension table, so no join ever multiplies rows and
a popular show is reduced by map-side partial aggregation instead of being
shuffled whole.  Groups are keyed by id; names are carried along, so equal
names with different ids stay apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

MONEY_SUM = T.DecimalType(20, 2)
REVENUE = T.DecimalType(31, 2)
BALANCE = T.DecimalType(32, 2)
WIDE_MONEY = T.DecimalType(38, 2)


def attendees_per_show(pairs: DataFrame) -> DataFrame:
    """(show_id, attendees) for shows with at least one admitted pair."""
    return pairs.groupBy("show_id").agg(F.count(F.lit(1)).alias("attendees"))


def fees_per_activity(bookings: DataFrame) -> DataFrame:
    """(activity_id, fees, bookings): exact fee sum (null if all null) and row count."""
    return bookings.groupBy("activity_id").agg(
        F.sum("fee").cast(MONEY_SUM).alias("fees"), F.count(F.lit(1)).alias("bookings"))


def sold_out_shows(pairs: DataFrame, shows: DataFrame, venues: DataFrame) -> DataFrame:
    """Shows whose attendee count equals their venue's capacity exactly."""
    counts = attendees_per_show(pairs)
    return (counts.join(shows.select("show_id", F.col("name").alias("show_name"), "venue_id"), "show_id")
            .join(venues.select("venue_id", "capacity"), "venue_id")
            .filter(F.col("attendees") == F.col("capacity"))
            .select("show_id", "show_name", "attendees", "capacity"))


def fees_by_activity_artist(bookings: DataFrame, activities: DataFrame, artists: DataFrame) -> DataFrame:
    """Total fee per (activity, artist) pair, largest first; both ends must exist."""
    totals = bookings.groupBy("activity_id", "artist_id").agg(F.sum("fee").cast(MONEY_SUM).alias("total_fee"))
    return (totals.join(activities.select("activity_id", F.col("name").alias("activity")), "activity_id")
            .join(artists.select("artist_id", F.col("name").alias("artist")), "artist_id")
            .select("activity_id", "activity", "artist_id", "artist", "total_fee")
            .orderBy(F.col("total_fee").desc_nulls_last(), "activity_id", "artist_id"))


def attendance_by_venue_show(pairs: DataFrame, shows: DataFrame, venues: DataFrame) -> DataFrame:
    """Attendee count of every attended show whose venue exists, with the venue id."""
    return (attendees_per_show(pairs)
            .join(shows.select("show_id", F.col("name").alias("show_name"), "venue_id"), "show_id")
            .join(venues.select("venue_id"), "venue_id", "left_semi")
            .select("venue_id", "show_id", "show_name", "attendees"))


def ticket_revenue(pairs: DataFrame, shows: DataFrame) -> DataFrame:
    """Attendees times ticket price per attended show, largest first; null price gives null."""
    return (attendees_per_show(pairs)
            .join(shows.select("show_id", F.col("name").alias("show_name"), "price"), "show_id")
            .select("show_id", "show_name", (F.col("attendees") * F.col("price")).cast(REVENUE).alias("revenue"))
            .orderBy(F.col("revenue").desc_nulls_last(), "show_id"))


def average_fee(bookings: DataFrame, artists: DataFrame) -> DataFrame:
    """Mean fee per booked artist (decimal, half-up to 6 places), largest first."""
    means = bookings.groupBy("artist_id").agg(F.avg("fee").cast(T.DecimalType(14, 6)).alias("average_fee"))
    return (means.join(artists.select("artist_id", F.col("name").alias("artist")), "artist_id")
            .select("artist_id", "artist", "average_fee")
            .orderBy(F.col("average_fee").desc_nulls_last(), "artist_id"))


def shows_without_attendees(pairs: DataFrame, shows: DataFrame) -> DataFrame:
    """Shows with no admitted attendee, with their start time.

    The pairs are reduced to one row per attended show first, so a show with a
    huge audience is not shuffled whole into one task of the anti-join.
    """
    attended = attendees_per_show(pairs).select("show_id")
    return (shows.join(attended, "show_id", "left_anti")
            .select("show_id", F.col("name").alias("show_name"), "starts_at"))


def busy_artists(bookings: DataFrame, artists: DataFrame, more_than: int = 3) -> DataFrame:
    """Artists booked for more than ``more_than`` distinct activities."""
    counts = (bookings.groupBy("artist_id").agg(F.count_distinct("activity_id").alias("activities"))
              .filter(F.col("activities") > more_than))
    return (counts.join(artists.select("artist_id", F.col("name").alias("artist")), "artist_id")
            .select("artist_id", "artist", "activities"))


def attendance_by_activity(pairs: DataFrame, shows: DataFrame, activities: DataFrame) -> DataFrame:
    """Attendances summed over each activity's shows, largest first."""
    per_activity = (attendees_per_show(pairs).join(shows.select("show_id", "activity_id"), "show_id")
                    .groupBy("activity_id").agg(F.sum("attendees").alias("attendees")))
    return (per_activity.join(activities.select("activity_id", F.col("name").alias("activity")), "activity_id")
            .select("activity_id", "activity", "attendees")
            .orderBy(F.col("attendees").desc(), "activity_id"))


def shows_by_address(shows: DataFrame, venues: DataFrame, collation: str | None = None) -> DataFrame:
    """Shows per venue address (venues sharing one merge), most first.

    Addresses compare exactly by default; a collation such as
    ``UNICODE_CI_AI`` merges addresses that differ only in case or accents.
    """
    per_venue = shows.groupBy("venue_id").agg(F.count(F.lit(1)).alias("shows"))
    address = F.col("address") if collation is None else F.collate(F.col("address"), collation)
    return (per_venue.join(venues.select("venue_id", "address"), "venue_id")
            .groupBy(address.alias("address")).agg(F.sum("shows").alias("shows"))
            .orderBy(F.col("shows").desc(), "address"))


def repeat_attendees(pairs: DataFrame, attendees: DataFrame, more_than: int = 1) -> DataFrame:
    """People admitted to more than ``more_than`` distinct shows, most first."""
    counts = (pairs.groupBy("attendee_id").agg(F.count_distinct("show_id").alias("shows"))
              .filter(F.col("shows") > more_than))
    names = attendees.groupBy("attendee_id").agg(F.min("name").alias("name"))
    return (counts.join(names, "attendee_id").select("attendee_id", "name", "shows")
            .orderBy(F.col("shows").desc(), "attendee_id"))


def _balance_inputs(pairs: DataFrame, shows: DataFrame, venues: DataFrame, bookings: DataFrame) -> DataFrame:
    return (shows.select("show_id", F.col("name").alias("show_name"), "starts_at", "price", "venue_id", "activity_id")
            .join(venues.select("venue_id", "rent"), "venue_id", "left")
            .join(fees_per_activity(bookings), "activity_id", "left")
            .join(attendees_per_show(pairs), "show_id", "left")
            .withColumn("attendees", F.coalesce("attendees", F.lit(0)))
            .withColumn("bookings", F.coalesce("bookings", F.lit(0))))


def show_balance(pairs: DataFrame, shows: DataFrame, venues: DataFrame, bookings: DataFrame) -> DataFrame:
    """Profit or loss per show: revenue - (rent + artist fees), by year, then balance.

    Fees are summed per activity and attendees counted per show before the
    joins, so neither side is multiplied by the other.  A show without fees
    or revenue counts 0 for it; a missing rent leaves the balance null.
    """
    b = _balance_inputs(pairs, shows, venues, bookings)
    cost = F.coalesce(F.col("fees"), F.lit(0)).cast(MONEY_SUM)
    revenue = F.coalesce(F.col("attendees") * F.col("price"), F.lit(0)).cast(REVENUE)
    return (b.select(F.year("starts_at").alias("year"), "show_id", "show_name", "rent",
                     cost.alias("artist_cost"), revenue.alias("revenue"))
            .withColumn("balance", (F.col("revenue") - (F.col("rent") + F.col("artist_cost"))).cast(BALANCE))
            .orderBy("year", F.col("balance").desc_nulls_last(), "show_id"))


def show_balance_as_written(pairs: DataFrame, shows: DataFrame, venues: DataFrame,
                            bookings: DataFrame) -> DataFrame:
    """The balance as a join-then-aggregate view computes it.

    Joining every booking row of the activity to every attendance row of the
    show multiplies the fees by the attendees and the revenue by the booking
    rows.  The same figures come out of the per-side aggregates times the
    other side's count, without building the joined rows.
    """
    b = _balance_inputs(pairs, shows, venues, bookings)
    a = F.col("attendees").cast(WIDE_MONEY)
    n = F.col("bookings").cast(WIDE_MONEY)
    cost = F.coalesce(F.col("fees") * F.greatest(a, F.lit(1)), F.lit(0)).cast(WIDE_MONEY)
    revenue = F.coalesce(F.col("price") * a * F.greatest(n, F.lit(1)), F.lit(0)).cast(WIDE_MONEY)
    return (b.select(F.year("starts_at").alias("year"), "show_id", "show_name", "rent",
                     cost.alias("artist_cost"), revenue.alias("revenue"))
            .withColumn("balance", (F.col("revenue") - (F.col("rent") + F.col("artist_cost"))).cast(WIDE_MONEY))
            .orderBy("year", F.col("balance").desc_nulls_last(), "show_id"))


def refresh_sold_out(attendance: DataFrame, shows: DataFrame, venues: DataFrame, touched: DataFrame | None = None) -> DataFrame:
    """Sold-out flags recomputed from the stored attendance, next to the stored flags.

    Only shows listed in ``touched`` (show_id) are counted, if it is given.
    """
    if touched is not None:
        ids = touched.select("show_id").distinct()
        attendance, shows = (df.join(ids, "show_id", "left_semi") for df in (attendance, shows))
    counts = attendance.groupBy("show_id").agg(F.count_distinct("attendee_id").alias("attendees"))
    flags = (shows.select("show_id", "venue_id", F.col("sold_out").alias("stored"))
             .join(venues.select("venue_id", "capacity"), "venue_id", "left")
             .join(counts, "show_id", "left")
             .withColumn("attendees", F.coalesce("attendees", F.lit(0)))
             .withColumn("sold_out", F.col("attendees") == F.col("capacity")))
    return flags.select("show_id", "attendees", "capacity", "sold_out", "stored",
                        (~F.col("sold_out").eqNullSafe(F.col("stored"))).alias("changed"))


def cancel(pairs: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Admitted pairs left after removing every pair with a cancellation."""
    return pairs.join(cancellations.select("show_id", "attendee_id"), ["show_id", "attendee_id"], "left_anti")


def show_occupancy(pairs: DataFrame, shows: DataFrame, venues: DataFrame) -> DataFrame:
    """Admitted attendees over venue capacity per show, to spot half-empty shows.

    occupancy is attendees / capacity as a decimal with 4 places (null when
    the venue or its capacity is missing, or the capacity is below 1).
    """
    counts = attendees_per_show(pairs)
    joined = (shows.select("show_id", F.col("name").alias("show_name"), "venue_id")
              .join(venues.select("venue_id", "capacity"), "venue_id", "left")
              .join(counts, "show_id", "left")
              .withColumn("attendees", F.coalesce("attendees", F.lit(0))))
    share = F.when(F.col("capacity") >= 1,
                   (F.col("attendees").cast(T.DecimalType(20, 0)) / F.col("capacity")).cast(T.DecimalType(9, 4)))
    return joined.select("show_id", "show_name", "venue_id", "attendees", "capacity", share.alias("occupancy"))


def venue_rent_cover(pairs: DataFrame, shows: DataFrame, venues: DataFrame) -> DataFrame:
    """Per venue: shows held, ticket revenue and rent paid over them, and whether revenue covers rent.

    Rent is paid once per show; a null price adds no revenue, a null rent
    leaves rent_paid and covered null.  Venues without shows are absent.
    """
    revenue = (attendees_per_show(pairs).join(shows.select("show_id", "price"), "show_id")
               .select("show_id", (F.col("attendees") * F.col("price")).alias("revenue")))
    per_venue = (shows.select("show_id", "venue_id").join(revenue, "show_id", "left")
                 .groupBy("venue_id").agg(F.count(F.lit(1)).alias("shows"),
                                          F.coalesce(F.sum("revenue"), F.lit(0)).cast(T.DecimalType(38, 2))
                                          .alias("revenue")))
    out = per_venue.join(venues.select("venue_id", "rent"), "venue_id")
    rent_paid = (F.col("rent") * F.col("shows")).cast(T.DecimalType(38, 2))
    return out.select("venue_id", "shows", "revenue", rent_paid.alias("rent_paid"),
                      (F.col("revenue") >= rent_paid).alias("covered"))


def artist_earnings_by_year(bookings: DataFrame, shows: DataFrame, artists: DataFrame) -> DataFrame:
    """Fees earned per artist and year: each show of an activity pays all its bookings.

    Booking fees are summed per (activity, artist) and shows counted per
    (activity, year) before the two meet, so the join has one row per
    artist, activity and year rather than per booking and show.
    """
    fees = (bookings.groupBy("activity_id", "artist_id").agg(F.sum("fee").alias("fee"))
            .filter(F.col("fee").isNotNull()))
    runs = shows.groupBy("activity_id", F.year("starts_at").alias("year")).agg(F.count(F.lit(1)).alias("shows"))
    earned = (fees.join(runs, "activity_id")
              .groupBy("artist_id", "year").agg(F.sum(F.col("fee") * F.col("shows")).cast(T.DecimalType(38, 2))
                                               .alias("earnings"),
                                               F.sum("shows").alias("shows")))
    return (earned.join(artists.select("artist_id", F.col("name").alias("artist")), "artist_id")
            .select("artist_id", "artist", "year", "shows", "earnings")
            .orderBy("year", F.col("earnings").desc(), "artist_id"))
