"""Event jobs: admission, cancellation, sold-out flags and the ten reports.

The SQL constants beside the jobs state the same results in plain SQL over
the tables registered under their own names; the tests run them on DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import admission, booking_curve, bookings, recommendations, reports
from marquee.session import new_run_dir, run_together, write_once
from marquee.sources.tables import read_tables
from marquee.sources.views import register_views


def _admitted(spark: SparkSession, tables_dir: str) -> tuple[dict[str, DataFrame], DataFrame]:
    t = read_tables(spark, tables_dir, "attendance", "shows", "venues", "attendees")
    return t, admission.seat(t["attendance"], t["shows"], t["venues"], t["attendees"])


def run_attendance_admission(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Admit requests in arrival order until each venue is full.

    Writes, below ``out_dir``: ``decisions`` (every distinct request with its
    verdict, split into ``outcome=attendance`` and ``outcome=quarantine`` in
    one pass), ``attendance`` (the admitted pairs) and ``sold_out`` (each
    show's flag), the last two derived from the written decisions as two
    concurrent jobs.  A run that was stopped continues when it is started
    again with the same ``out_dir``: tables already complete are kept.
    """
    out_dir = out_dir or new_run_dir(spark, "attendance_admission")
    t = read_tables(spark, tables_dir, "attendance", "shows", "venues", "attendees")
    decisions = admission.admit(t["attendance"], t["shows"], t["venues"], t["attendees"])
    outcome = F.when(F.col("admitted"), F.lit("attendance")).otherwise(F.lit("quarantine")).alias("outcome")
    write_once(decisions.select("*", outcome), f"{out_dir}/decisions", "outcome")
    written = spark.read.schema(decisions.withColumn("outcome", outcome).schema).parquet(f"{out_dir}/decisions")
    pairs = written.where("outcome = 'attendance'").select("show_id", "attendee_id")
    flags = admission.sold_out_flags(pairs, t["shows"], t["venues"])
    run_together(lambda: write_once(pairs, f"{out_dir}/attendance"), lambda: write_once(flags, f"{out_dir}/sold_out"))
    return written.drop("outcome")


def run_attendance_cancellation(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Remove cancelled attendances and recompute attendance and sold-out flags.

    Writes ``attendance`` (the remaining pairs) and ``sold_out`` below ``out_dir``.
    """
    out_dir = out_dir or new_run_dir(spark, "attendance_cancellation")
    t, pairs = _admitted(spark, tables_dir)
    cancellations = read_tables(spark, tables_dir, "cancellations")["cancellations"]
    remaining = reports.cancel(pairs, cancellations)
    remaining.write.mode("errorifexists").parquet(f"{out_dir}/attendance")
    flags = admission.sold_out_flags(spark.read.parquet(f"{out_dir}/attendance"), t["shows"], t["venues"])
    flags.write.mode("errorifexists").parquet(f"{out_dir}/sold_out")
    return spark.read.parquet(f"{out_dir}/sold_out")


def waitlist_promotion(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Give seats freed by cancellations to the people turned away from full shows, first come first served.

    Writes ``attendance`` (those still attending and the promoted) and
    ``sold_out`` below ``out_dir``; returns the waiting list with its verdicts.
    """
    out_dir = out_dir or new_run_dir(spark, "waitlist_promotion")
    t = read_tables(spark, tables_dir, "attendance", "shows", "venues", "attendees", "cancellations")
    decisions = admission.admit(t["attendance"], t["shows"], t["venues"], t["attendees"])
    write_once(decisions, f"{out_dir}/decisions")
    decisions = spark.read.schema(decisions.schema).parquet(f"{out_dir}/decisions")
    remaining = reports.cancel(admission.admitted_pairs(decisions), t["cancellations"])
    waiting = admission.promote(decisions, remaining, t["cancellations"], t["shows"], t["venues"])
    write_once(waiting, f"{out_dir}/waiting")
    waiting = spark.read.schema(waiting.schema).parquet(f"{out_dir}/waiting")
    write_once(remaining.unionByName(waiting.where("promoted").select("show_id", "attendee_id")), f"{out_dir}/attendance")
    attendance = spark.read.schema(remaining.schema).parquet(f"{out_dir}/attendance")
    write_once(admission.sold_out_flags(attendance, t["shows"], t["venues"]), f"{out_dir}/sold_out")
    return waiting


def activity_recommendations(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """The other activities to recommend to each activity's attendees, by shared audience."""
    t, pairs = _admitted(spark, tables_dir)
    return recommendations.similar_activities(pairs, t["shows"], k)


def show_booking_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seats taken, given back and held per show and day, and the peak so far."""
    t, pairs = _admitted(spark, tables_dir)
    cancellations = read_tables(spark, tables_dir, "cancellations")["cancellations"]
    return booking_curve.booking_curve(booking_curve.seat_times(pairs, t["attendance"], cancellations))


def artist_day_clashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days on which an artist is due at more than one venue."""
    t = read_tables(spark, tables_dir, "bookings", "shows")
    return bookings.artist_day_clashes(t["bookings"], t["shows"])


def lineup_booking(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store each activity's bookings only if none of them breaks a rule.

    Writes ``bookings`` (accepted line-ups) and ``quarantine`` (every booking
    of a refused one) below ``out_dir``; returns the counts behind each verdict.
    """
    out_dir = out_dir or new_run_dir(spark, "lineup_booking")
    t = read_tables(spark, tables_dir, "bookings", "activities", "artists")
    lineups = bookings.check_lineups(t["bookings"], t["activities"], t["artists"])
    write_once(lineups, f"{out_dir}/lineups")
    lineups = spark.read.schema(lineups.schema).parquet(f"{out_dir}/lineups")
    accepted = lineups.where("accepted").select("activity_id")
    run_together(*[lambda name=name, how=how: write_once(t["bookings"].join(accepted, "activity_id", how), f"{out_dir}/{name}")
                   for name, how in (("bookings", "left_semi"), ("quarantine", "left_anti"))])
    return lineups


def refresh_sold_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sold-out flags from the attendance table as loaded, with the stored flag."""
    t = read_tables(spark, tables_dir, "attendance", "shows", "venues")
    return reports.refresh_sold_out(t["attendance"], t["shows"], t["venues"])


def sold_out_shows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shows whose admitted attendees exactly fill their venue."""
    t, pairs = _admitted(spark, tables_dir)
    return reports.sold_out_shows(pairs, t["shows"], t["venues"])


def fees_by_activity_artist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total booking fee per activity and artist, largest first."""
    t = read_tables(spark, tables_dir, "bookings", "activities", "artists")
    return reports.fees_by_activity_artist(t["bookings"], t["activities"], t["artists"])


def attendance_by_venue_show(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admitted attendees of every attended show, with its venue."""
    t, pairs = _admitted(spark, tables_dir)
    return reports.attendance_by_venue_show(pairs, t["shows"], t["venues"])


def ticket_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admitted attendees times ticket price per show, largest first."""
    t, pairs = _admitted(spark, tables_dir)
    return reports.ticket_revenue(pairs, t["shows"])


def average_fee(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean booking fee per artist, largest first."""
    t = read_tables(spark, tables_dir, "bookings", "artists")
    return reports.average_fee(t["bookings"], t["artists"])


def shows_without_attendees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shows with no admitted attendee."""
    t, pairs = _admitted(spark, tables_dir)
    return reports.shows_without_attendees(pairs, t["shows"])


def busy_artists(spark: SparkSession, tables_dir: str, more_than: int = 3) -> DataFrame:
    """Artists booked for more than ``more_than`` distinct activities."""
    t = read_tables(spark, tables_dir, "bookings", "artists")
    return reports.busy_artists(t["bookings"], t["artists"], more_than)


def attendance_by_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Admitted attendances summed over the shows of each activity."""
    t, pairs = _admitted(spark, tables_dir)
    activities = read_tables(spark, tables_dir, "activities")["activities"]
    return reports.attendance_by_activity(pairs, t["shows"], activities)


def shows_by_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shows per exact venue address, venues sharing an address merged."""
    t = read_tables(spark, tables_dir, "shows", "venues")
    return reports.shows_by_address(t["shows"], t["venues"])


def repeat_attendees(spark: SparkSession, tables_dir: str, more_than: int = 1) -> DataFrame:
    """People admitted to more than ``more_than`` distinct shows."""
    t, pairs = _admitted(spark, tables_dir)
    return reports.repeat_attendees(pairs, t["attendees"], more_than)


def show_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-show profit or loss, registered as the view ``show_balance`` beside
    the seven event tables (the attendance view holds the admitted pairs)."""
    t, pairs = _admitted(spark, tables_dir)
    more = read_tables(spark, tables_dir, "activities", "artists", "bookings")
    register_views({"venues": t["venues"], "activities": more["activities"], "artists": more["artists"],
                    "attendees": t["attendees"], "shows": t["shows"], "attendance": pairs,
                    "bookings": more["bookings"]})
    reports.show_balance(pairs, t["shows"], t["venues"], more["bookings"]).createOrReplaceTempView("show_balance")
    return spark.table("show_balance")


def show_balance_as_written(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The balance as a join-then-aggregate view computes it (each side multiplied by the other)."""
    t, pairs = _admitted(spark, tables_dir)
    bookings = read_tables(spark, tables_dir, "bookings")["bookings"]
    return reports.show_balance_as_written(pairs, t["shows"], t["venues"], bookings)


# Admitted (show_id, attendee_id) pairs in SQL: each pair's first request,
# ranked within its show by arrival, is admitted while the rank fits the venue.
ADMITTED_PAIRS_CTE = """
WITH req AS (SELECT DISTINCT request_id, show_id, attendee_id FROM attendance),
bookable AS (
  SELECT s.show_id, v.capacity FROM shows s JOIN venues v ON s.venue_id = v.venue_id
  WHERE v.capacity >= 1),
valid AS (
  SELECT r.request_id, r.show_id, r.attendee_id, b.capacity FROM req r JOIN bookable b ON r.show_id = b.show_id
  WHERE r.attendee_id IN (SELECT attendee_id FROM attendees)),
firsts AS (
  SELECT show_id, attendee_id, min(request_id) AS first_request, min(capacity) AS capacity
  FROM valid GROUP BY show_id, attendee_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY show_id ORDER BY first_request) AS seat FROM firsts),
admitted AS (SELECT show_id, attendee_id, first_request FROM ranked WHERE seat <= capacity)
"""

ATTENDANCE_ADMISSION_SQL = ADMITTED_PAIRS_CTE + """
SELECT r.request_id, r.show_id, r.attendee_id,
       CASE WHEN b.show_id IS NULL THEN 'unknown_show'
            WHEN r.attendee_id NOT IN (SELECT attendee_id FROM attendees) THEN 'unknown_attendee'
            WHEN a.first_request = r.request_id THEN NULL
            WHEN a.first_request IS NOT NULL THEN 'duplicate'
            ELSE 'full' END AS reason
FROM req r LEFT JOIN bookable b ON r.show_id = b.show_id
LEFT JOIN admitted a ON r.show_id = a.show_id AND r.attendee_id = a.attendee_id
"""
ATTENDANCE_ADMISSION_SQL = (
    "SELECT request_id, show_id, attendee_id, reason IS NULL AS admitted, reason FROM ("
    + ATTENDANCE_ADMISSION_SQL + ")")

ACTIVITY_RECOMMENDATIONS_SQL = ADMITTED_PAIRS_CTE + """
, audience AS (SELECT DISTINCT activity_id, attendee_id FROM admitted JOIN shows USING (show_id)),
sizes AS (SELECT activity_id, count(*) AS n FROM audience GROUP BY activity_id),
common AS (SELECT a.activity_id, b.activity_id AS other_activity_id, count(*) AS shared
  FROM audience a JOIN audience b ON a.attendee_id = b.attendee_id AND a.activity_id <> b.activity_id GROUP BY ALL),
scored AS (SELECT c.*, shared / (s.n + o.n - shared) AS similarity FROM common c
  JOIN sizes s ON s.activity_id = c.activity_id JOIN sizes o ON o.activity_id = other_activity_id),
placed AS (SELECT *, row_number() OVER (PARTITION BY activity_id ORDER BY similarity DESC, other_activity_id) AS rank FROM scored)
SELECT activity_id, rank, other_activity_id, shared, similarity FROM placed WHERE rank <= 5
"""

SHOW_BOOKING_CURVE_SQL = ADMITTED_PAIRS_CTE + """
, seats AS (SELECT a.show_id, a.attendee_id, r.requested_at AS taken_at,
    (SELECT min(cancelled_at) FROM cancellations c
     WHERE c.show_id = a.show_id AND c.attendee_id = a.attendee_id AND c.cancelled_at > r.requested_at) AS returned_at
  FROM admitted a JOIN (SELECT DISTINCT request_id, requested_at FROM attendance) r ON r.request_id = a.first_request),
moves AS (SELECT show_id, taken_at AS moment, 1 AS taken, 0 AS returned FROM seats
  UNION ALL SELECT show_id, returned_at, 0, 1 FROM seats WHERE returned_at IS NOT NULL),
moments AS (SELECT show_id, moment, sum(taken) AS taken, sum(returned) AS returned FROM moves GROUP BY ALL),
running AS (SELECT *, sum(taken - returned) OVER (PARTITION BY show_id ORDER BY moment) AS held FROM moments),
peaks AS (SELECT *, max(held) OVER (PARTITION BY show_id ORDER BY moment) AS peak FROM running)
SELECT show_id, CAST(moment AS DATE) AS day, CAST(sum(taken) AS BIGINT) AS taken, CAST(sum(returned) AS BIGINT) AS returned,
  CAST(arg_max(held, moment) AS BIGINT) AS held, CAST(max(peak) AS BIGINT) AS peak
FROM peaks GROUP BY ALL
"""

SOLD_OUT_SHOWS_SQL = ADMITTED_PAIRS_CTE + """
, counts AS (SELECT show_id, count(*) AS attendees FROM admitted GROUP BY show_id)
SELECT s.show_id, s.name AS show_name, c.attendees, v.capacity
FROM counts c JOIN shows s ON c.show_id = s.show_id JOIN venues v ON s.venue_id = v.venue_id
WHERE c.attendees = v.capacity
"""

FEES_BY_ACTIVITY_ARTIST_SQL = """
SELECT b.activity_id, a.name AS activity, b.artist_id, r.name AS artist,
       CAST(sum(b.fee) AS DECIMAL(20,2)) AS total_fee
FROM bookings b JOIN activities a ON b.activity_id = a.activity_id JOIN artists r ON b.artist_id = r.artist_id
GROUP BY b.activity_id, a.name, b.artist_id, r.name
ORDER BY total_fee DESC
"""

ATTENDANCE_BY_VENUE_SHOW_SQL = ADMITTED_PAIRS_CTE + """
SELECT s.venue_id, s.show_id, s.name AS show_name, count(*) AS attendees
FROM admitted p JOIN shows s ON p.show_id = s.show_id
WHERE s.venue_id IN (SELECT venue_id FROM venues)
GROUP BY s.venue_id, s.show_id, s.name
"""

TICKET_REVENUE_SQL = ADMITTED_PAIRS_CTE + """
SELECT s.show_id, s.name AS show_name, CAST(count(*) * s.price AS DECIMAL(31,2)) AS revenue
FROM admitted p JOIN shows s ON p.show_id = s.show_id
GROUP BY s.show_id, s.name, s.price
ORDER BY revenue DESC
"""

AVERAGE_FEE_SQL = """
WITH sums AS (
  SELECT artist_id, CAST(sum(fee) * 100 AS HUGEINT) AS cents, count(fee) AS n FROM bookings GROUP BY artist_id),
means AS (
  SELECT artist_id, CASE WHEN n > 0 THEN sign(cents) * ((abs(cents) * 20000 + n) // (2 * n)) END AS micros
  FROM sums)
SELECT m.artist_id, r.name AS artist,
       CAST(CAST(m.micros AS DECIMAL(20,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(14,6)) AS average_fee
FROM means m JOIN artists r ON m.artist_id = r.artist_id
ORDER BY average_fee DESC
"""

SHOWS_WITHOUT_ATTENDEES_SQL = ADMITTED_PAIRS_CTE + """
SELECT s.show_id, s.name AS show_name, s.starts_at FROM shows s
WHERE s.show_id NOT IN (SELECT show_id FROM admitted)
"""

BUSY_ARTISTS_SQL = """
SELECT b.artist_id, r.name AS artist, count(DISTINCT b.activity_id) AS activities
FROM bookings b JOIN artists r ON b.artist_id = r.artist_id
GROUP BY b.artist_id, r.name
HAVING count(DISTINCT b.activity_id) > 3
"""

ATTENDANCE_BY_ACTIVITY_SQL = ADMITTED_PAIRS_CTE + """
SELECT a.activity_id, a.name AS activity, count(*) AS attendees
FROM admitted p JOIN shows s ON p.show_id = s.show_id JOIN activities a ON s.activity_id = a.activity_id
GROUP BY a.activity_id, a.name
ORDER BY attendees DESC
"""

SHOWS_BY_ADDRESS_SQL = """
SELECT v.address, count(*) AS shows
FROM shows s JOIN venues v ON s.venue_id = v.venue_id
GROUP BY v.address
ORDER BY shows DESC
"""

REPEAT_ATTENDEES_SQL = ADMITTED_PAIRS_CTE + """
, people AS (SELECT attendee_id, min(name) AS name FROM attendees GROUP BY attendee_id)
SELECT p.attendee_id, n.name, count(DISTINCT p.show_id) AS shows
FROM admitted p JOIN people n ON p.attendee_id = n.attendee_id
GROUP BY p.attendee_id, n.name
HAVING count(DISTINCT p.show_id) > 1
ORDER BY shows DESC
"""

_BALANCE_PARTS = ADMITTED_PAIRS_CTE + """
, counts AS (SELECT show_id, count(*) AS a FROM admitted GROUP BY show_id),
fees AS (SELECT activity_id, sum(fee) AS fees, count(*) AS b FROM bookings GROUP BY activity_id),
parts AS (
  SELECT CAST(year(s.starts_at) AS INTEGER) AS year, s.show_id, s.name AS show_name, v.rent, s.price,
         coalesce(c.a, 0) AS a, coalesce(f.b, 0) AS b, f.fees
  FROM shows s LEFT JOIN venues v ON s.venue_id = v.venue_id
  LEFT JOIN counts c ON s.show_id = c.show_id LEFT JOIN fees f ON s.activity_id = f.activity_id)
"""

SHOW_BALANCE_SQL = _BALANCE_PARTS + """
, money AS (
  SELECT year, show_id, show_name, rent, CAST(coalesce(fees, 0) AS DECIMAL(20,2)) AS artist_cost,
         CAST(coalesce(a * price, 0) AS DECIMAL(31,2)) AS revenue FROM parts)
SELECT *, CAST(revenue - (rent + artist_cost) AS DECIMAL(32,2)) AS balance FROM money
ORDER BY year, balance DESC
"""

SHOW_BALANCE_AS_WRITTEN_SQL = _BALANCE_PARTS + """
, money AS (
  SELECT year, show_id, show_name, rent,
         CAST(coalesce(fees * greatest(a, 1), 0) AS DECIMAL(38,2)) AS artist_cost,
         CAST(coalesce(price * a * greatest(b, 1), 0) AS DECIMAL(38,2)) AS revenue FROM parts)
SELECT *, CAST(revenue - (rent + artist_cost) AS DECIMAL(38,2)) AS balance FROM money
ORDER BY year, balance DESC
"""

REFRESH_SOLD_OUT_SQL = """
WITH counts AS (SELECT show_id, count(DISTINCT attendee_id) AS n FROM attendance GROUP BY show_id),
flags AS (
  SELECT s.show_id, coalesce(c.n, 0) AS attendees, v.capacity, coalesce(c.n, 0) = v.capacity AS sold_out,
         s.sold_out AS stored
  FROM shows s LEFT JOIN venues v ON s.venue_id = v.venue_id LEFT JOIN counts c ON s.show_id = c.show_id)
SELECT *, sold_out IS DISTINCT FROM stored AS changed FROM flags
"""

ATTENDANCE_CANCELLATION_SQL = ADMITTED_PAIRS_CTE + """
, remaining AS (
  SELECT show_id, attendee_id FROM admitted p
  WHERE NOT EXISTS (SELECT 1 FROM cancellations c WHERE c.show_id = p.show_id AND c.attendee_id = p.attendee_id)),
counts AS (SELECT show_id, count(*) AS n FROM remaining GROUP BY show_id)
SELECT s.show_id, coalesce(c.n, 0) AS attendees, coalesce(c.n, 0) = v.capacity AS sold_out
FROM shows s LEFT JOIN venues v ON s.venue_id = v.venue_id LEFT JOIN counts c ON s.show_id = c.show_id
"""


def show_occupancy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each show's seats taken by admitted attendees."""
    t, pairs = _admitted(spark, tables_dir)
    return reports.show_occupancy(pairs, t["shows"], t["venues"])


def venue_rent_cover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each venue's ticket revenue covers the rent of its shows."""
    t, pairs = _admitted(spark, tables_dir)
    return reports.venue_rent_cover(pairs, t["shows"], t["venues"])


def artist_earnings_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fees per artist and year over the shows of their activities."""
    t = read_tables(spark, tables_dir, "bookings", "shows", "artists")
    return reports.artist_earnings_by_year(t["bookings"], t["shows"], t["artists"])


SHOW_OCCUPANCY_SQL = ADMITTED_PAIRS_CTE + """
, counts AS (SELECT show_id, count(*) AS n FROM admitted GROUP BY show_id)
SELECT s.show_id, s.name AS show_name, s.venue_id, coalesce(c.n, 0) AS attendees, v.capacity,
       CASE WHEN v.capacity >= 1 THEN CAST(round(CAST(coalesce(c.n, 0) AS DECIMAL(20,0)) / v.capacity, 4)
            AS DECIMAL(9,4)) END AS occupancy
FROM shows s LEFT JOIN venues v ON s.venue_id = v.venue_id LEFT JOIN counts c ON s.show_id = c.show_id
"""

VENUE_RENT_COVER_SQL = ADMITTED_PAIRS_CTE + """
, counts AS (SELECT show_id, count(*) AS n FROM admitted GROUP BY show_id),
per_venue AS (
  SELECT s.venue_id, count(*) AS shows, CAST(coalesce(sum(c.n * s.price), 0) AS DECIMAL(38,2)) AS revenue
  FROM shows s LEFT JOIN counts c ON s.show_id = c.show_id GROUP BY s.venue_id)
SELECT p.venue_id, p.shows, p.revenue, CAST(v.rent * p.shows AS DECIMAL(38,2)) AS rent_paid,
       p.revenue >= CAST(v.rent * p.shows AS DECIMAL(38,2)) AS covered
FROM per_venue p JOIN venues v ON p.venue_id = v.venue_id
"""

ARTIST_EARNINGS_BY_YEAR_SQL = """
WITH fees AS (SELECT activity_id, artist_id, sum(fee) AS fee FROM bookings GROUP BY 1, 2 HAVING sum(fee) IS NOT NULL),
runs AS (SELECT activity_id, CAST(year(starts_at) AS INTEGER) AS year, count(*) AS shows FROM shows GROUP BY 1, 2)
SELECT f.artist_id, a.name AS artist, r.year, sum(r.shows) AS shows,
       CAST(sum(f.fee * r.shows) AS DECIMAL(38,2)) AS earnings
FROM fees f JOIN runs r ON f.activity_id = r.activity_id JOIN artists a ON f.artist_id = a.artist_id
GROUP BY f.artist_id, a.name, r.year
ORDER BY year, earnings DESC
"""

ARTIST_DAY_CLASHES_SQL = """
SELECT b.artist_id, CAST(s.starts_at AS DATE) AS day, count(DISTINCT s.show_id) AS shows, count(DISTINCT s.venue_id) AS venues
FROM (SELECT DISTINCT activity_id, artist_id FROM bookings) b JOIN shows s ON b.activity_id = s.activity_id
GROUP BY ALL HAVING count(DISTINCT s.venue_id) >= 2
"""

LINEUP_BOOKING_SQL = """
SELECT *, activity_id IN (SELECT activity_id FROM activities) AND bad_fees + unknown_artists + repeated_artists = 0 AS accepted
FROM (SELECT activity_id, count(*) AS bookings, count(*) FILTER (fee IS NULL OR fee <= 0) AS bad_fees,
  count(*) FILTER (artist_id IS NULL OR artist_id NOT IN (SELECT artist_id FROM artists)) AS unknown_artists,
  (SELECT count(*) FROM (SELECT artist_id FROM bookings r WHERE r.activity_id = b.activity_id AND artist_id IS NOT NULL
                         GROUP BY artist_id HAVING count(*) > 1)) AS repeated_artists
      FROM bookings b GROUP BY activity_id)
"""

WAITLIST_PROMOTION_SQL = f"""
WITH decisions AS ({ATTENDANCE_ADMISSION_SQL}),
gone AS (SELECT DISTINCT show_id, attendee_id FROM cancellations),
remaining AS (SELECT show_id, count(*) AS n FROM (SELECT show_id, attendee_id FROM decisions WHERE admitted
              EXCEPT SELECT * FROM gone) GROUP BY show_id),
waiting AS (SELECT show_id, attendee_id, min(request_id) AS request_id FROM decisions ANTI JOIN gone USING (show_id, attendee_id)
            WHERE reason = 'full' GROUP BY ALL),
placed AS (SELECT *, row_number() OVER (PARTITION BY show_id ORDER BY request_id) AS position FROM waiting)
SELECT p.show_id, p.attendee_id, p.request_id, p.position, p.position <= v.capacity - coalesce(r.n, 0) AS promoted
FROM placed p JOIN shows s ON s.show_id = p.show_id JOIN venues v ON v.venue_id = s.venue_id
LEFT JOIN remaining r ON r.show_id = p.show_id
"""
