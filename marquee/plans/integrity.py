"""Integrity jobs of the event tables: checks, deletes, key changes and the load.

Each check reads the tables with their declared schemas and reports failing
rows; the delete and key-change jobs write their new tables to a fresh
folder, never over the tables being read.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import admission
from marquee.operators import integrity as ig
from marquee.session import new_run_dir, run_together, write_once
from marquee.sources import csv
from marquee.sources.tables import EVENT_TABLES, SCHEMAS, read_table, read_tables, table_path


def check_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the event tables breaking a column rule, each with its first failure."""
    t = read_tables(spark, tables_dir, "venues", "activities", "artists", "attendees", "shows", "bookings")
    return ig.check_columns(t)


def check_unique(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Report keys held by several rows, and write each table with its first row per key.

    First means the smallest request_id for attendance and the smallest whole
    row (in column order) elsewhere.
    """
    out_dir = out_dir or new_run_dir(spark, "check_unique")
    t = read_tables(spark, tables_dir, "attendees", "bookings", "attendance", "venues", "shows")
    report = ig.check_unique(t)

    def write_first(name: str, df: DataFrame):
        order = [F.col("request_id")] if name == "attendance" else [F.col(c) for c in df.columns]
        return lambda: ig.keep_first(df, ig.PRIMARY_KEYS[name], order).write.mode("errorifexists").parquet(
            f"{out_dir}/{name}")

    # The five tables are independent: their writes run as concurrent jobs.
    run_together(*[write_first(name, df) for name, df in t.items()])
    return report


def check_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Child rows whose foreign key has no parent row."""
    return ig.missing_references(read_tables(spark, tables_dir, *EVENT_TABLES))


def check_contacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every attendee row with its first failing contact rule, or null."""
    return ig.check_contacts(read_table(spark, tables_dir, "attendees"))


def check_show_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every show with its activity's start; shows starting earlier are tagged."""
    t = read_tables(spark, tables_dir, "shows", "activities")
    return ig.check_show_dates(t["shows"], t["activities"])


def assign_attendee_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dense auto-increment ids for attendee rows in load order."""
    return ig.assign_ids(read_table(spark, tables_dir, "attendees"))


def delete_venues_restrict(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delete venues without a usable capacity unless a show still names them.

    Writes the venues table without the deleted venues; returns the verdicts.
    """
    out_dir = out_dir or new_run_dir(spark, "delete_venues_restrict")
    t = read_tables(spark, tables_dir, "venues", "shows")
    targets = t["venues"].filter(F.col("capacity").isNull() | (F.col("capacity") < 1))
    verdicts = ig.restrict_delete(targets, t["shows"], "venue_id").withColumnRenamed("blocking", "blocking_shows")
    verdicts.write.mode("errorifexists").parquet(f"{out_dir}/verdicts")
    written = spark.read.parquet(f"{out_dir}/verdicts")
    gone = written.filter("deleted").select("venue_id")
    t["venues"].join(gone, "venue_id", "left_anti").write.mode("errorifexists").parquet(f"{out_dir}/venues")
    return written


def delete_attendees_cascade(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delete attendees with bad contact data and, cascading, their attendance rows.

    Writes the attendees and attendance tables without them; returns per
    deleted id the number of attendee and attendance rows removed.
    """
    out_dir = out_dir or new_run_dir(spark, "delete_attendees_cascade")
    t = read_tables(spark, tables_dir, "attendees", "attendance")
    bad = ig.check_contacts(t["attendees"]).filter(F.col("reason").isNotNull()).select("attendee_id")
    report, people, attendance = ig.cascade_delete(bad, t["attendees"], t["attendance"], "attendee_id")
    run_together(lambda: people.write.mode("errorifexists").parquet(f"{out_dir}/attendees"),
                 lambda: attendance.write.mode("errorifexists").parquet(f"{out_dir}/attendance"))
    return report.select("attendee_id", F.col("parent_rows").alias("attendee_rows"),
                         F.col("child_rows").alias("attendance_rows"))


def event_tables_cleanup(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Delete artists without a biography with their bookings, then unattended shows, then unused activities.

    Each delete sees the tables as the one before left them; a show or
    activity that a row still names is refused.  Writes the four tables
    without the deleted rows; returns one verdict per requested key.
    """
    out_dir = out_dir or new_run_dir(spark, "event_tables_cleanup")
    t = read_tables(spark, tables_dir, "artists", "bookings", "shows", "attendance", "activities")

    def kept(name: str, df: DataFrame) -> DataFrame:
        write_once(df, f"{out_dir}/{name}")
        return spark.read.schema(df.schema).parquet(f"{out_dir}/{name}")

    def verdicts(name: str, key: str, df: DataFrame, deleted: Column, blocking: Column, cascaded: Column) -> DataFrame:
        return df.select(F.lit(name).alias("table_name"), F.col(key).alias("row_id"), deleted.alias("deleted"),
                         blocking.cast("bigint").alias("blocking_rows"), cascaded.cast("bigint").alias("cascaded_rows"))

    report, artists, bookings = ig.cascade_delete(t["artists"].where("biography IS NULL AND artist_id IS NOT NULL"),
                                                  t["artists"], t["bookings"], "artist_id")
    found = [verdicts("artists", "artist_id", report, F.lit(True), F.lit(0), F.col("child_rows"))]
    kept("artists", artists)
    naming = {"shows": t["attendance"].select("show_id")}
    bookings = kept("bookings", bookings)
    for name, key in (("shows", "show_id"), ("activities", "activity_id")):
        asked = kept(f"requested_{name}", ig.restrict_delete(t[name].where(F.col(key).isNotNull()), naming[name], key))
        left = kept(name, t[name].join(asked.where("deleted"), key, "left_anti"))
        found.append(verdicts(name, key, asked, F.col("deleted"), F.col("blocking"), F.lit(0)))
        if name == "shows":
            naming["activities"] = left.select("activity_id").unionByName(bookings.select("activity_id"))
    return found[0].unionByName(found[1]).unionByName(found[2])


def load_event_csv(spark: SparkSession, csv_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the seven event tables from ``<csv_dir>/<table>.csv``, each one file or a folder of files.

    No rule is applied and no row dropped.  The typed tables are written to
    ``out_dir`` as every other job reads them; returns all their rows
    together, columns that a table lacks being null.
    """
    out_dir = out_dir or new_run_dir(spark, "event_csv")

    def load(name: str) -> DataFrame:
        write_once(csv.load_table(spark, f"{csv_dir.rstrip('/')}/{name}.csv", SCHEMAS[name]), table_path(out_dir, name))
        return read_table(spark, out_dir, name).select(F.lit(name).alias("table_name"), "*")

    loaded = run_together(*[lambda name=name: load(name) for name in EVENT_TABLES])
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), loaded)


def deliver_attendees(stored: DataFrame, delivery: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Add a later delivery to the stored attendees; known ids and invalid contacts are refused.

    Writes ``attendees`` (the stored rows, unchanged, and one valid row for
    each new id) and ``delivery`` (every delivered row by outcome, with its
    copies and the reason of a refusal).  Returns per delivered id the rows
    delivered, the valid ones, and whether the id was stored or added.
    """
    spark = stored.sparkSession
    out_dir = out_dir or new_run_dir(spark, "deliver_attendees")
    held = stored.select("attendee_id").distinct().withColumn("_held", F.lit(True))
    rows = (delivery.groupBy(*delivery.columns).agg(F.count(F.lit(1)).alias("_copies")).join(held, "attendee_id", "left")
            .select(*delivery.columns, "_copies",
                    F.coalesce(ig.contact_failure(), F.when(F.col("_held"), F.lit("stored_id"))).alias("reason")))
    decided = _enforce_keys("attendees", rows)
    write_once(decided, f"{out_dir}/delivery", "outcome")
    decided = spark.read.schema(decided.schema).parquet(f"{out_dir}/delivery")
    write_once(stored.unionByName(decided.where("outcome = 'accepted'").select(*stored.columns)), f"{out_dir}/attendees")
    valid = F.col("reason").isNull() | F.col("reason").isin("stored_id", "duplicate_key")
    return (decided.groupBy("attendee_id")
            .agg(F.sum("copies").alias("delivered"), F.sum(F.when(valid, F.col("copies")).otherwise(0)).alias("valid"),
                 F.bool_or(F.col("outcome") == "accepted").alias("added"))
            .join(held, "attendee_id", "left")
            .select("attendee_id", "delivered", "valid", F.col("_held").isNotNull().alias("stored"), "added"))


def rekey_activities(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                     offset: int = ig.REKEY_OFFSET) -> DataFrame:
    """Move every activity key up by ``offset`` and carry it to shows and bookings.

    Writes the three changed tables to a new folder; returns one row per changed row.
    """
    out_dir = out_dir or new_run_dir(spark, "rekey_activities")
    t = read_tables(spark, tables_dir, "activities", "shows", "bookings")
    mapping = ig.key_mapping(t["activities"], "activity_id", F.col("activity_id") + F.lit(offset))
    mapping.write.mode("errorifexists").parquet(f"{out_dir}/mapping")
    mapping = spark.read.parquet(f"{out_dir}/mapping")
    # The three rekeyed tables only read the written mapping: concurrent jobs.
    run_together(*[lambda name=name: ig.rekey(t[name], "activity_id", mapping).write.mode("errorifexists")
                   .parquet(f"{out_dir}/{name}") for name in ("activities", "shows", "bookings")])
    changes = [ig.rekey_changes("activities", t["activities"], "activity_id", ["activity_id"], mapping),
               ig.rekey_changes("shows", t["shows"], "activity_id", ["show_id"], mapping),
               ig.rekey_changes("bookings", t["bookings"], "activity_id", ["activity_id", "artist_id"], mapping)]
    return changes[0].unionByName(changes[1]).unionByName(changes[2])


def _checked(name: str, df: DataFrame, accepted: dict[str, DataFrame]) -> DataFrame:
    """Distinct rows of one table with copies and their first failure (null = passes)."""
    rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    reason = ig.first_failure(ig.COLUMN_RULES[name]) if name in ig.COLUMN_RULES else F.lit(None).cast("string")
    if name == "attendees":
        reason = F.coalesce(reason, ig.contact_failure())
    rows = rows.withColumn("reason", reason)
    for child, column, parent, parent_column in ig.REFERENCES:
        if child == name and parent in accepted:
            keys = accepted[parent].select(F.col(parent_column).alias(column)).distinct().withColumn("_ok", F.lit(1))
            rows = (rows.join(keys, column, "left")
                    .withColumn("reason", F.coalesce("reason", F.when(F.col("_ok").isNull(),
                                                                      F.lit(f"missing_{parent}"))))
                    .drop("_ok"))
    if name == "shows":
        starts = accepted["activities"].select("activity_id", F.col("starts_at").alias("_activity_start"))
        rows = (rows.join(starts, "activity_id", "left")
                .withColumn("reason", F.coalesce("reason", F.when(F.col("starts_at") < F.col("_activity_start"),
                                                                  F.lit("before_activity"))))
                .drop("_activity_start"))
    return rows.select(*df.columns, "_copies", "reason")


def _enforce_keys(name: str, rows: DataFrame) -> DataFrame:
    """Rows with ``copies``, ``reason`` and ``outcome`` once the primary key is enforced.

    The first passing row per key is accepted once; its extra copies and the
    other passing rows of its key are quarantined as ``duplicate_key``.
    """
    key = ig.PRIMARY_KEYS[name]
    data = [c for c in rows.columns if c not in ("_copies", "reason")]
    passing = rows.filter(F.col("reason").isNull())
    winners = ig.keep_first(passing, key, [F.col(c) for c in data]).select(*data)
    # Rows are matched to their key's winner null-safely: a null value in a
    # column must still match itself.
    first = winners.select(*[F.col(k).alias(f"_w_{k}") for k in key], F.struct(*data).alias("_winner"))
    marked = passing.join(first, [passing[k].eqNullSafe(first[f"_w_{k}"]) for k in key], "left")
    won = F.struct(*[F.col(c) for c in data]).eqNullSafe(F.col("_winner"))
    later = (marked.select(*data, F.when(won, F.col("_copies") - 1).otherwise(F.col("_copies")).alias("copies"))
             .filter(F.col("copies") > 0).withColumn("reason", F.lit("duplicate_key")))
    failed = rows.filter(F.col("reason").isNotNull()).withColumnRenamed("_copies", "copies")
    accepted = winners.select(*data, F.lit(1).cast("bigint").alias("copies"),
                              F.lit(None).cast("string").alias("reason"))
    return (accepted.withColumn("outcome", F.lit("accepted"))
            .unionByName(failed.unionByName(later).withColumn("outcome", F.lit("quarantine"))))


def _load_parents(name: str) -> set[str]:
    """Tables that must be loaded before ``name``: its references, the
    activities for the show-date rule, and the seat inputs of attendance."""
    parents = {parent for child, _, parent, _ in ig.REFERENCES if child == name}
    if name == "shows":
        parents.add("activities")
    if name == "attendance":
        parents |= {"shows", "venues", "attendees"}
    return parents


def _decided_requests(requests: DataFrame, stored: DataFrame | None, parents: dict[str, DataFrame]) -> DataFrame:
    """Attendance requests after admission, with ``copies``, ``reason`` and ``outcome``.

    ``stored`` requests hold their seats and count as admitted before.  Copies
    of an accepted request are quarantined as ``repeated_request``.
    """
    key = ["request_id", "show_id", "attendee_id"]
    decided = admission.admit(requests, parents["shows"], parents["venues"], parents["attendees"], stored,
                              of_copies={"requested_at": F.min("requested_at"), "_n": F.count(F.lit(1))})
    extra = F.col("_extra") == 1
    return (decided.where("request_id is not null")
            .withColumn("_extra", F.explode(F.when(F.col("admitted") & (F.col("_n") > 1), F.array(F.lit(0), F.lit(1))).otherwise(F.array(F.lit(0)))))
            .select(*key, "requested_at",
                    F.when(extra, F.col("_n") - 1).when(F.col("admitted"), F.lit(1)).otherwise(F.col("_n")).cast("bigint").alias("copies"),
                    F.when(extra, F.lit("repeated_request")).otherwise(F.col("reason")).alias("reason"),
                    F.when(F.col("admitted") & ~extra, F.lit("accepted")).otherwise(F.lit("quarantine")).alias("outcome")))


def load_delivery(spark: SparkSession, delivery: dict[str, DataFrame], out_dir: str,
                  stored: dict[str, DataFrame] | None = None) -> DataFrame:
    """Load a delivery of the seven event tables, parents first, and enforce every rule.

    Tables without an unloaded parent are loaded together (venues,
    activities, artists and attendees, then shows and bookings, then
    attendance).

    Per table, in load order: column rules (and contact rules for attendees),
    references to *accepted* parent rows, stored or new, the date rule for
    shows, keys that are stored already, then the primary key among the new
    rows (the first row per key wins).  Attendance requests then go through
    admission against the seats that stored ones left.

    Each table is written once, split by outcome: ``<table>/outcome=accepted``
    and ``<table>/outcome=quarantine``, the latter with the first failure and
    the number of copies.  ``published`` is written last: without it
    ``stored_tables`` refuses the folder, so a delivery counts as a whole or
    not at all.  A stopped run continues when started again with the same
    ``out_dir``.  Returns (table_name, reason, rows): a null reason counts
    accepted rows.
    """
    accepted: dict[str, DataFrame] = {}
    written: dict[str, DataFrame] = {}

    def load(name: str) -> DataFrame:
        held = stored[name] if stored else None
        parents = {parent: df.unionByName(stored[parent]) if stored else df for parent, df in accepted.items()}
        if name == "attendance":
            tagged = _decided_requests(delivery[name], held, parents)
        else:
            rows = _checked(name, delivery[name], parents)
            if held is not None:
                key = ig.PRIMARY_KEYS[name]
                rows = (rows.join(held.select(*key).distinct().withColumn("_held", F.lit(True)), key, "left")
                        .withColumn("reason", F.coalesce("reason", F.when(F.col("_held"), F.lit("stored_key")))).drop("_held"))
            tagged = _enforce_keys(name, rows)
        write_once(tagged, f"{out_dir}/{name}", "outcome")
        return spark.read.schema(tagged.schema).parquet(f"{out_dir}/{name}")

    # Tables whose parents are all loaded are written together, as concurrent
    # Spark jobs: the small parent tables share the cluster instead of queueing.
    pending = list(EVENT_TABLES)
    with ThreadPoolExecutor(max_workers=len(EVENT_TABLES)) as pool:
        while pending:
            wave = [name for name in pending if _load_parents(name) <= set(accepted)]
            if not wave:
                raise ValueError(f"tables {pending} wait on parents that are never loaded")
            # Every job of the wave finishes before the next wave sees its tables.
            for name, df in list(zip(wave, pool.map(load, wave))):
                written[name] = df
                accepted[name] = df.filter(F.col("outcome") == "accepted").select(*SCHEMAS[name].names)
            pending = [name for name in pending if name not in wave]
    counts = reduce(DataFrame.unionByName, [
        df.groupBy("reason").agg(F.sum("copies").alias("rows")).select(F.lit(name).alias("table_name"), "reason", "rows")
        for name, df in written.items()])
    write_once(counts, f"{out_dir}/published")
    return spark.read.schema(counts.schema).parquet(f"{out_dir}/published")


def stored_tables(spark: SparkSession, *loads: str) -> dict[str, DataFrame]:
    """The accepted rows of all seven tables from the folders of completed loads."""
    for folder in loads:
        spark.read.parquet(f"{folder}/published")       # raises for a load that was stopped
    return {name: reduce(DataFrame.unionByName, [
        spark.read.schema(f"{', '.join(f'{f.name} {f.dataType.simpleString()}' for f in SCHEMAS[name])}, outcome string")
        .parquet(f"{folder}/{name}").where("outcome = 'accepted'").drop("outcome") for folder in loads]) for name in EVENT_TABLES}


def event_tables_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Load the seven event tables into a new store; see ``load_delivery``."""
    return load_delivery(spark, read_tables(spark, tables_dir, *EVENT_TABLES), out_dir or new_run_dir(spark, "event_tables_load"))


def append_delivery(spark: SparkSession, loads: list[str], delivery: dict[str, DataFrame], out_dir: str | None = None) -> DataFrame:
    """Add a later delivery of all seven tables to what the folders ``loads`` hold.

    Stored rows are neither changed nor written again: the delivery becomes
    one more folder for ``stored_tables``.  Delivering the same rows twice
    adds nothing.
    """
    return load_delivery(spark, delivery, out_dir or new_run_dir(spark, "event_tables_append"), stored_tables(spark, *loads))


CHECK_COLUMNS_SQL = """
SELECT 'attendees' AS table_name, CAST(attendee_id AS VARCHAR) AS row_key,
  CASE WHEN name IS NULL THEN 'not_null'
       WHEN length(name) > 100 OR length(phone) > 20 OR length(email) > 100 THEN 'length' END AS reason
FROM attendees
UNION ALL
SELECT 'venues', CAST(venue_id AS VARCHAR),
  CASE WHEN capacity IS NULL THEN 'not_null' WHEN length(address) > 255 OR length(town) > 100 THEN 'length'
       WHEN capacity < 1 THEN 'capacity' END FROM venues
UNION ALL
SELECT 'activities', CAST(activity_id AS VARCHAR),
  CASE WHEN name IS NULL OR starts_at IS NULL THEN 'not_null'
       WHEN length(name) > 100 OR length(address) > 255 THEN 'length' END FROM activities
UNION ALL
SELECT 'artists', CAST(artist_id AS VARCHAR),
  CASE WHEN name IS NULL THEN 'not_null' WHEN length(name) > 100 THEN 'length' END FROM artists
UNION ALL
SELECT 'shows', CAST(show_id AS VARCHAR),
  CASE WHEN name IS NULL OR starts_at IS NULL OR venue_id IS NULL OR activity_id IS NULL THEN 'not_null'
       WHEN length(name) > 100 THEN 'length' END FROM shows
UNION ALL
SELECT 'bookings', CAST(activity_id AS VARCHAR) || ':' || CAST(artist_id AS VARCHAR),
  CASE WHEN fee IS NULL THEN 'not_null' WHEN fee <= 0 THEN 'fee' END FROM bookings
"""
CHECK_COLUMNS_SQL = f"SELECT * FROM ({CHECK_COLUMNS_SQL}) WHERE reason IS NOT NULL"


def _duplicates_sql(table: str, key: list[str]) -> str:
    keys = ", ".join(key)
    text = " || ':' || ".join(f"CAST({k} AS VARCHAR)" for k in key)
    return (f"SELECT '{table}' AS table_name, {text} AS row_key, copies, versions > 1 AS differing FROM "
            f"(SELECT {keys}, count(*) AS copies FROM {table} GROUP BY {keys}) c JOIN "
            f"(SELECT {keys}, count(*) AS versions FROM (SELECT DISTINCT * FROM {table}) GROUP BY {keys}) d "
            f"USING ({keys}) WHERE copies > 1")


CHECK_UNIQUE_SQL = "\nUNION ALL\n".join([
    _duplicates_sql("attendees", ["attendee_id"]),
    _duplicates_sql("bookings", ["activity_id", "artist_id"]),
    _duplicates_sql("attendance", ["show_id", "attendee_id"]),
    _duplicates_sql("venues", ["venue_id"]),
    _duplicates_sql("shows", ["show_id"]),
])

CHECK_REFERENCES_SQL = """
SELECT 'shows.venue_id' AS relation, CAST(show_id AS VARCHAR) AS child_key, venue_id AS missing_id FROM shows
WHERE venue_id NOT IN (SELECT venue_id FROM venues)
UNION ALL
SELECT 'shows.activity_id', CAST(show_id AS VARCHAR), activity_id FROM shows
WHERE activity_id NOT IN (SELECT activity_id FROM activities)
UNION ALL
SELECT 'attendance.show_id', CAST(request_id AS VARCHAR), show_id FROM attendance
WHERE show_id NOT IN (SELECT show_id FROM shows)
UNION ALL
SELECT 'attendance.attendee_id', CAST(request_id AS VARCHAR), attendee_id FROM attendance
WHERE attendee_id NOT IN (SELECT attendee_id FROM attendees)
UNION ALL
SELECT 'bookings.activity_id', CAST(activity_id AS VARCHAR) || ':' || CAST(artist_id AS VARCHAR), activity_id
FROM bookings WHERE activity_id NOT IN (SELECT activity_id FROM activities)
UNION ALL
SELECT 'bookings.artist_id', CAST(activity_id AS VARCHAR) || ':' || CAST(artist_id AS VARCHAR), artist_id
FROM bookings WHERE artist_id NOT IN (SELECT artist_id FROM artists)
"""

CHECK_CONTACTS_SQL = r"""
SELECT attendee_id, name, phone, email,
  CASE WHEN email IS NOT NULL AND NOT regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')
         THEN 'email'
       WHEN phone IS NOT NULL AND NOT regexp_full_match(phone, '[0-9]*') THEN 'phone_digits'
       WHEN phone IS NOT NULL AND (length(phone) < 7 OR length(phone) > 15) THEN 'phone_length' END AS reason
FROM attendees
"""

CHECK_SHOW_DATES_SQL = """
SELECT s.show_id, s.activity_id, s.starts_at, a.starts_at AS activity_starts_at,
  CASE WHEN s.starts_at < a.starts_at THEN 'before_activity' END AS reason
FROM shows s LEFT JOIN activities a ON s.activity_id = a.activity_id
"""

ASSIGN_ATTENDEE_IDS_SQL = """
SELECT row_number() OVER (ORDER BY signed_up_at NULLS FIRST, attendee_id NULLS FIRST, phone NULLS FIRST,
                          email NULLS FIRST, name NULLS FIRST) AS new_id,
       attendee_id, name, phone, email, signed_up_at
FROM attendees
"""

DELETE_VENUES_RESTRICT_SQL = """
WITH refs AS (SELECT venue_id, count(*) AS n FROM shows GROUP BY venue_id)
SELECT v.venue_id, r.n IS NULL AS deleted, coalesce(r.n, 0) AS blocking_shows
FROM (SELECT DISTINCT venue_id FROM venues WHERE capacity IS NULL OR capacity < 1) v
LEFT JOIN refs r ON v.venue_id = r.venue_id
"""

DELETE_ATTENDEES_CASCADE_SQL = """
WITH bad AS (SELECT DISTINCT attendee_id FROM (""" + CHECK_CONTACTS_SQL + """) WHERE reason IS NOT NULL)
SELECT b.attendee_id,
  (SELECT count(*) FROM attendees a WHERE a.attendee_id = b.attendee_id) AS attendee_rows,
  (SELECT count(*) FROM attendance t WHERE t.attendee_id = b.attendee_id) AS attendance_rows
FROM bad b
"""

REKEY_ACTIVITIES_SQL = """
WITH m AS (
  SELECT DISTINCT activity_id AS old_id, activity_id + 1000000000000000 AS new_id FROM activities
  WHERE activity_id + 1000000000000000 NOT IN (SELECT activity_id FROM activities))
SELECT 'activities' AS table_name, CAST(a.activity_id AS VARCHAR) AS row_key, m.old_id, m.new_id
FROM activities a JOIN m ON a.activity_id = m.old_id
UNION ALL
SELECT 'shows', CAST(s.show_id AS VARCHAR), m.old_id, m.new_id FROM shows s JOIN m ON s.activity_id = m.old_id
UNION ALL
SELECT 'bookings', CAST(b.activity_id AS VARCHAR) || ':' || CAST(b.artist_id AS VARCHAR), m.old_id, m.new_id
FROM bookings b JOIN m ON b.activity_id = m.old_id
"""

EVENT_TABLES_CLEANUP_SQL = """
WITH bare AS (SELECT DISTINCT artist_id FROM artists WHERE biography IS NULL),
booked AS (SELECT * FROM bookings WHERE artist_id IS NULL OR artist_id NOT IN (FROM bare)),
asked AS (SELECT DISTINCT show_id, (SELECT count(*) FROM attendance a WHERE a.show_id = s.show_id) AS n FROM shows s),
held AS (SELECT activity_id FROM shows WHERE show_id IN (SELECT show_id FROM asked WHERE n > 0)
         UNION ALL SELECT activity_id FROM booked)
SELECT 'artists' AS table_name, artist_id AS row_id, true AS deleted, 0 AS blocking_rows,
  (SELECT count(*) FROM bookings b WHERE b.artist_id = bare.artist_id) AS cascaded_rows FROM bare
UNION ALL SELECT 'shows', show_id, n = 0, n, 0 FROM asked
UNION ALL SELECT 'activities', activity_id, n = 0, n, 0 FROM (
  SELECT DISTINCT activity_id, (SELECT count(*) FROM held h WHERE h.activity_id = a.activity_id) AS n FROM activities a)
"""
