"""Imports, deliveries, merges, line-ups and waiting lists on hand-made rows."""

import datetime

from pyspark.sql import functions as F

from marquee.operators import admission, bookings, documents, pages
from marquee.plans import integrity
from marquee.plans.documents import import_documents
from marquee.sources.csv import load_table
from marquee.sources.tables import MOVIE_CSV_COLUMNS

DOC = "_id string, title string, year int, cast array<string>, genres array<string>"


def test_copies_of_a_film_merge_in_order_of_first_appearance(spark):
    docs = spark.createDataFrame([
        ("b", "X", None, ["Bo", "and", "Al"], None), ("a", "X", None, ["Cy", None, "Bo"], None), ("c", "X", 2000, ["and"], []),
        ("d", "Y", 1999, None, ["Undefined", "Drama"]), ("e", "Y", 1999, [], ["and", "Drama"])], DOC)
    want = {("a", "X", None, 2, ("Cy", "Bo", "Al"), None), ("c", "X", 2000, 1, ("Undefined",), ("Undefined",)),
            ("d", "Y", 1999, 2, ("Undefined",), ("Drama", "and"))}

    def merged(df):
        return {tuple(tuple(v) if isinstance(v, list) else v for v in r) for r in documents.merge_copies(df).collect()}

    assert merged(docs) == want
    assert merged(documents.repair(docs)) == want


def test_importing_movies_twice_adds_them_once(spark, scratch):
    docs = spark.createDataFrame([("1", "Old", None, None, []), ("2", "Kept", 2001, ["A"], None)], DOC)
    docs.write.json(f"{scratch}/docs")
    lines = [(2, "Old\u00a0", None, "P", None, "P", "Drama||War"), (3, "Kept", "2001", "Q", "R", "S", None),
             (4, "New\u00a0", "1990", "Q", None, "Q", "Drama||War"), (5, "New", "1990", "Z", None, None, "Other"),
             (6, "Kept", None, None, None, None, None)]
    known = ["line_no", "movie_title", "title_year", "actor_1_name", "actor_2_name", "actor_3_name", "genres"]
    rows = spark.createDataFrame(lines, "line_no long, " + ", ".join(f"{c} string" for c in known[1:]))
    rows = rows.withColumns({c: F.lit(None).cast("string") for c in MOVIE_CSV_COLUMNS if c not in known})
    once = import_documents(spark, f"{scratch}/docs", rows, f"{scratch}/once")
    want = {"1": ("Old", None, None, []), "2": ("Kept", 2001, ["A"], None), "csv:4": ("New", 1990, ["Q", "Q"], ["Drama", "War"]),
            "csv:6": ("Kept", None, [], [])}
    assert {r["_id"]: tuple(r)[1:] for r in once.collect()} == want
    once.write.json(f"{scratch}/again")
    assert import_documents(spark, f"{scratch}/again", rows, f"{scratch}/twice").count() == len(want)


def test_latest_page_completes_a_movie(spark):
    day = datetime.datetime
    page = "<html><head><meta name='description' content='{}'></head><body>{}</body></html>"
    stored = spark.createDataFrame([
        (1, "u", day(2020, 1, 1), page.format("old", "")), (2, "u", day(2021, 1, 1), page.format("new", "")),
        (3, "u", day(2021, 1, 1), page.format("newest", "")), (4, "w", day(2021, 1, 1), "")],
        "page_id long, url string, fetched_at timestamp_ntz, html string")
    movies = spark.createDataFrame([("A", 1, "u", 5), ("B", 1, "u", None), ("C", 1, None, None), ("D", 1, "x", 7)],
                                   "movie_title string, title_year int, movie_imdb_link string, budget long")
    got = {r.movie_title: (r.page_id, r.cast, r.budget, r.budget_source) for r in pages.with_page_facts(movies, stored).collect()}
    assert got == {"A": (3, [], 5, "csv"), "B": (3, [], None, None), "C": (None, None, None, None), "D": (None, None, 7, "csv")}


def test_lineups_are_stored_whole_or_not_at_all(spark):
    rows = [(1, 1, 5), (1, 2, 5), (2, 1, 0), (2, 9, None), (3, 1, 5), (3, 1, 5), (4, 1, 5)]
    df = spark.createDataFrame(rows, "activity_id long, artist_id long, fee int")
    got = bookings.check_lineups(df, spark.createDataFrame([(1,), (2,), (3,)], "activity_id long"),
                                 spark.createDataFrame([(1,), (2,), (2,)], "artist_id long"))
    assert sorted(map(tuple, got.collect())) == [(1, 2, 0, 0, 0, True), (2, 2, 2, 1, 0, False), (3, 2, 0, 0, 1, False),
                                                 (4, 1, 0, 0, 0, False)]


def test_freed_seats_go_to_those_who_asked_first(spark):
    pair = "show_id long, attendee_id long"
    decisions = spark.createDataFrame([(1, 1, 1, None), (2, 1, 2, None), (3, 1, 3, "full"), (4, 1, 4, "full"), (5, 1, 3, "full"),
                                       (6, 1, 5, "full"), (7, 2, 9, "full")], f"request_id long, {pair}, reason string")
    cancelled = spark.createDataFrame([(1, 2), (1, 3)], pair)
    got = admission.promote(decisions, spark.createDataFrame([(1, 1), (2, 1)], pair), cancelled,
                            spark.createDataFrame([(1, 7), (2, 8)], "show_id long, venue_id long"),
                            spark.createDataFrame([(7, 2), (8, 1)], "venue_id long, capacity int"))
    assert sorted(map(tuple, got.collect())) == [(1, 4, 4, 1, True), (1, 5, 6, 2, False), (2, 9, 7, 1, False)]


def test_delivery_adds_each_new_attendee_once(spark, scratch):
    # Made-up contact data for the test.
    columns = "attendee_id long, name string, phone string, email string, signed_up_at timestamp_ntz"
    stored = spark.createDataFrame([(1, "a", "bad", None, None)], columns)
    new = spark.createDataFrame([(1, "a", None, None, None), (2, "b", "1234567", None, None), (2, "b", "1234567", None, None),
                                 (2, "c", None, None, None), (3, "d", "12", None, None)], columns)
    got = integrity.deliver_attendees(stored, new, f"{scratch}/first")
    assert sorted(map(tuple, got.collect())) == [(1, 1, 1, True, False), (2, 3, 3, False, True), (3, 1, 0, False, False)]
    table = spark.read.parquet(f"{scratch}/first/attendees")
    assert sorted(r.attendee_id for r in table.collect()) == [1, 2]
    refused = spark.read.parquet(f"{scratch}/first/delivery").where("outcome = 'quarantine'")
    assert {(r.attendee_id, r.reason) for r in refused.collect()} == {(1, "stored_id"), (2, "duplicate_key"), (3, "phone_length")}
    assert refused.agg(F.sum("copies")).first()[0] == 4
    assert not any(r.added for r in integrity.deliver_attendees(table, new, f"{scratch}/second").collect())


def test_cleanup_writes_tables_without_the_deleted_rows(spark, small_dir, scratch):
    report = integrity.event_tables_cleanup(spark, small_dir, scratch)
    gone = {(r.table_name, r.row_id) for r in report.where("deleted").collect()}
    for name, key in (("artists", "artist_id"), ("shows", "show_id"), ("activities", "activity_id")):
        before = {r[0] for r in spark.read.parquet(f"{small_dir}/{name}.parquet").select(key).collect()}
        after = {r[0] for r in spark.read.parquet(f"{scratch}/{name}").select(key).collect()}
        assert before - after == {i for table, i in gone if table == name}
    assert spark.read.parquet(f"{scratch}/artists").where("biography IS NULL").isEmpty()


def test_csv_keeps_empty_text_apart_from_null(spark, scratch):
    with open(f"{scratch}/t.csv", "w") as f:
        f.write('id,text\n1,\n2,""\n3," a, ""b"" \\"\n4,"x\ny"\n')
    schema = spark.createDataFrame([], "id long, text string").schema
    assert {r.id: r.text for r in load_table(spark, f"{scratch}/t.csv", schema).collect()} == {
        1: None, 2: "", 3: ' a, "b" \\', 4: "x\ny"}
