"""Seat admission: requests are admitted in arrival order until a venue is full.

A request is admitted when its show and attendee are known, the same person
has no earlier admitted request for that show, and fewer than ``capacity``
requests of the show were admitted before it.  Walking requests one by one is
inherently sequential, but the result has a closed form:

* a later request of an already-requested (show, attendee) pair is never
  admitted: it is a ``duplicate`` if the pair's first request got a seat and
  ``full`` otherwise (the show was full when the first one came, and stays so);
* a pair's first request is admitted exactly when its rank among the first
  requests of its show, in arrival order, is at most the capacity.

So admission is one rank per show.  A plain ``row_number`` over the show would
sort a very popular show's requests in a single task, so the rank is built in
two levels instead: arrival ids are cut into blocks of at most
``block_size`` ids, each (show, block) group is ranked on its own (at most
``block_size`` rows per task), and a running sum over the small per-block
counts gives every block its offset.  Blocks that start after the show is
already full are dropped before any sorting: their requests are all refused.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_SIZE = 1 << 16

UNKNOWN_SHOW = "unknown_show"
UNKNOWN_ATTENDEE = "unknown_attendee"
DUPLICATE = "duplicate"
FULL = "full"


def bookable_shows(shows: DataFrame, venues: DataFrame) -> DataFrame:
    """(show_id, capacity) of shows whose venue exists with a capacity of at least 1."""
    seats = venues.filter(F.col("capacity") >= 1).select("venue_id", "capacity")
    return shows.select("show_id", "venue_id").join(seats, "venue_id").select("show_id", "capacity")


def rank_in_group(df: DataFrame, group: str, order: str, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """Add ``rank``: 1-based position of each row within ``group`` by ``order``.

    ``order`` must be a unique integer per row of a group.  No task ever holds
    more than ``block_size`` rows of one group, however large the group is.
    """
    blocked = df.withColumn("_block", F.floor(F.col(order) / F.lit(block_size)))
    per_block = blocked.groupBy(group, "_block").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_block.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    joined = blocked.join(offsets, [group, "_block"])
    w = Window.partitionBy(group, "_block").orderBy(order)
    return joined.withColumn("rank", F.col("_offset") + F.row_number().over(w)).drop("_block", "_offset")


def first_in_group(df: DataFrame, group: str, order: str, limit: str,
                   block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """The rows of ``df`` among the first ``limit`` of their ``group`` by ``order``.

    Ranks as ``rank_in_group`` does, but blocks that start past the limit are
    dropped by their offsets before the rows are shuffled into blocks and
    sorted, so a show that is far oversubscribed only sorts the blocks that
    can still take a seat.  ``limit`` names a column constant per group;
    ``order`` must be a unique integer per row of a group.  Blocks that end
    within the limit are still ranked: telling them apart would need a second
    shuffle of the candidates, which costs more than sorting a bounded block.
    """
    blocked = df.withColumn("_block", F.floor(F.col(order) / F.lit(block_size)))
    per_block = blocked.groupBy(group, "_block").agg(F.count(F.lit(1)).alias("_n"),
                                                     F.max(limit).alias("_limit"))
    before = Window.partitionBy(group).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (per_block.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
               .filter(F.col("_offset") < F.col("_limit")).select(group, "_block", "_offset"))
    joined = blocked.join(offsets, [group, "_block"])
    w = Window.partitionBy(group, "_block").orderBy(order)
    return (joined.withColumn("_rank", F.col("_offset") + F.row_number().over(w))
            .filter(F.col("_rank") <= F.col(limit)).drop("_block", "_offset", "_rank"))


def _pair_status(requests: DataFrame, shows: DataFrame, venues: DataFrame, attendees: DataFrame,
                 prior_admitted: DataFrame | None, block_size: int,
                 prior_taken: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(status per requested pair, seated pairs).

    Validity belongs to the (show, attendee) pair, so requests are first
    reduced to one row per pair holding its first request id (an aggregation
    with a map-side partial step: repeats and copies vanish before the
    shuffle), and only those pairs meet the show and attendee tables.
    """
    status = requests.groupBy("show_id", "attendee_id").agg(F.min("request_id").alias("_first"))
    known = attendees.select("attendee_id").distinct().withColumn("_known", F.lit(True))
    if prior_admitted is not None:
        # Earlier pairs are joined first: the pairs still lie as they were grouped.
        prior_pairs = prior_admitted.select("show_id", "attendee_id").distinct().withColumn("_prior", F.lit(True))
        status = status.join(prior_pairs, ["show_id", "attendee_id"], "left")
        if prior_taken is not None:
            taken = prior_taken.select("show_id", F.col("taken").alias("_taken"))
        else:
            taken = prior_admitted.groupBy("show_id").agg(F.count(F.lit(1)).alias("_taken"))
        places = bookable_shows(shows, venues).join(taken, "show_id", "left").withColumn(
            "_seats", F.col("capacity") - F.coalesce(F.col("_taken"), F.lit(0))).drop("_taken")
    else:
        status = status.withColumn("_prior", F.lit(None).cast("boolean"))
        places = bookable_shows(shows, venues).withColumn("_seats", F.col("capacity"))
    status = status.join(places, "show_id", "left").join(known, "attendee_id", "left")
    candidates = status.filter(F.col("capacity").isNotNull() & F.col("_known").isNotNull() & F.col("_prior").isNull())
    seated = first_in_group(candidates.select("show_id", "attendee_id", F.col("_first").alias("request_id"), "_seats"),
                            "show_id", "request_id", "_seats", block_size)
    return status, seated.select("show_id", "attendee_id")


def seat(requests: DataFrame, shows: DataFrame, venues: DataFrame, attendees: DataFrame,
         block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """The admitted (show_id, attendee_id) pairs: the attendance table after its rules.

    The same pairs as the admitted rows of ``admit``, without deciding every
    single request.
    """
    return _pair_status(requests, shows, venues, attendees, None, block_size)[1]


def admit(requests: DataFrame, shows: DataFrame, venues: DataFrame, attendees: DataFrame,
          prior_admitted: DataFrame | None = None,
          block_size: int = DEFAULT_BLOCK_SIZE, prior_taken: DataFrame | None = None,
          of_copies: dict[str, Column] | None = None, repeated: bool = True) -> DataFrame:
    """Decide every distinct request: (request_id, show_id, attendee_id, admitted, reason).

    ``requests`` needs request_id, show_id and attendee_id; rows repeated under
    one request_id are copies and are decided once.  ``prior_admitted`` holds
    (show_id, attendee_id) pairs admitted by earlier batches: their seats are
    taken and their pairs count as already admitted, so a stream can be
    decided batch by batch with the same result as one pass.  It only has to
    hold the earlier pairs that this batch requests again; ``prior_taken``
    (show_id, taken) then gives the seats already taken per show.
    ``of_copies`` adds columns: aggregates over the copies of each request.
    Without copies in ``requests``, ``repeated=False`` saves looking for them.
    """
    status, seated = _pair_status(requests, shows, venues, attendees, prior_admitted, block_size, prior_taken)
    status = status.join(seated.withColumn("_seated", F.lit(True)), ["show_id", "attendee_id"], "left")
    # Copies go first, in an aggregation keyed by the whole request: a pair
    # requested very many times spreads over tasks by request id, and the join
    # back to the pair status stays free to be split by skew-join handling
    # (an aggregation after the join would pin a hot pair to one task).
    key, further = ["request_id", "show_id", "attendee_id"], of_copies or {}
    distinct_requests = requests.select(*key)
    if further:
        distinct_requests = requests.groupBy(*key).agg(*[column.alias(name) for name, column in further.items()])
    elif repeated:
        distinct_requests = distinct_requests.distinct()
    rows = distinct_requests.join(status, ["show_id", "attendee_id"])
    reason = (F.when(F.col("capacity").isNull(), F.lit(UNKNOWN_SHOW))
              .when(F.col("_known").isNull(), F.lit(UNKNOWN_ATTENDEE))
              .when(F.col("_prior").isNotNull(), F.lit(DUPLICATE))
              .when((F.col("request_id") == F.col("_first")) & F.col("_seated"), F.lit(None).cast("string"))
              .when(F.col("_seated"), F.lit(DUPLICATE))
              .otherwise(F.lit(FULL)))
    return rows.select(*key, reason.isNull().alias("admitted"), reason.alias("reason"), *further)


def admitted_pairs(decisions: DataFrame) -> DataFrame:
    """The attendance table after its rules: admitted (show_id, attendee_id) pairs."""
    return decisions.filter("admitted").select("show_id", "attendee_id")


def sold_out_flags(pairs: DataFrame, shows: DataFrame, venues: DataFrame) -> DataFrame:
    """(show_id, attendees, sold_out) for every show: attendance equals capacity.

    sold_out is null when the venue or its capacity is missing.
    """
    counts = pairs.groupBy("show_id").agg(F.count(F.lit(1)).alias("attendees"))
    cap = shows.select("show_id", "venue_id").join(venues.select("venue_id", "capacity"), "venue_id", "left")
    return (cap.join(counts, "show_id", "left")
            .select("show_id", F.coalesce("attendees", F.lit(0)).alias("attendees"),
                    (F.coalesce("attendees", F.lit(0)) == F.col("capacity")).alias("sold_out")))


def promote(decisions: DataFrame, remaining: DataFrame, cancellations: DataFrame, shows: DataFrame,
            venues: DataFrame) -> DataFrame:
    """The people turned away from full shows, in the order they asked, and who gets a freed seat.

    ``remaining`` holds the pairs still attending.  Whoever cancelled a
    request no longer waits.  Returns (show_id, attendee_id, request_id,
    position, promoted).
    """
    pair = ["show_id", "attendee_id"]
    waiting = (decisions.where(F.col("reason") == FULL).groupBy(*pair).agg(F.min("request_id").alias("request_id"))
               .join(cancellations.select(*pair).distinct(), pair, "left_anti"))
    taken = remaining.groupBy("show_id").agg(F.count(F.lit(1)).alias("_taken"))
    free = (shows.select("show_id", "venue_id").join(venues.select("venue_id", "capacity"), "venue_id")
            .join(taken, "show_id", "left")
            .select("show_id", (F.col("capacity") - F.coalesce("_taken", F.lit(0))).alias("_free")))
    return (rank_in_group(waiting, "show_id", "request_id").join(free, "show_id", "left")
            .select(*pair, "request_id", F.col("rank").cast("bigint").alias("position"),
                    F.coalesce(F.col("rank") <= F.col("_free"), F.lit(False)).alias("promoted")))
