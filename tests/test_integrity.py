"""Integrity rules on hand-made rows."""

from pyspark.sql import functions as F

from marquee.operators import integrity as ig


def test_contact_rules_in_order(spark):
    # Made-up contact data for the test.
    rows = [(1, "a", "1234567", "ana@mail.example"), (2, "b", "123456", None), (3, "c", "1234567890123456", None),
            (4, "d", "123456789012345", "x@bcde"), (5, "e", "+34 600", "OK@MAIL.EXAMPLE"),
            (6, "f", None, " ana@mail.example"), (7, "g", None, None), (8, "h", "", None)]
    df = spark.createDataFrame(rows, "attendee_id long, name string, phone string, email string")
    got = {r.attendee_id: r.reason for r in ig.check_contacts(df).collect()}
    assert got == {1: None, 2: "phone_length", 3: "phone_length", 4: "email", 5: "phone_digits", 6: "email",
                   7: None, 8: "phone_length"}


def test_dense_numbers_have_no_gaps_over_many_partitions(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") % 97).alias("k"), "id")
    numbered = ig.dense_numbers(df, [F.col("k"), F.col("id")]).collect()
    assert sorted(r.new_id for r in numbered) == list(range(1, 5001))
    by_order = [r.new_id for r in sorted(numbered, key=lambda r: (r.k, r.id))]
    assert by_order == list(range(1, 5001))


def test_first_failure_and_duplicates(spark):
    venues = spark.createDataFrame([(1, None, "x"), (2, 0, "y"), (3, 5, "z" * 256), (3, 5, "z" * 256), (4, 5, "ok")],
                                   "venue_id long, capacity int, address string")
    rules = ig.TableRules(["venue_id"], ["capacity"], {"address": 255}, [("capacity", "capacity < 1")])
    got = sorted(tuple(r) for r in ig.column_failures("venues", venues, rules).collect())
    assert got == [("venues", "1", "not_null"), ("venues", "2", "capacity"), ("venues", "3", "length"),
                   ("venues", "3", "length")]
    dups = ig.duplicate_keys("venues", venues, ["venue_id"]).collect()
    assert [(r.row_key, r.copies, r.differing) for r in dups] == [("3", 2, False)]


def test_restrict_cascade_and_rekey(spark):
    venues = spark.createDataFrame([(1,), (2,)], "venue_id long")
    shows = spark.createDataFrame([(10, 1), (11, 1)], "show_id long, venue_id long")
    got = sorted(tuple(r) for r in ig.restrict_delete(venues, shows, "venue_id").collect())
    assert got == [(1, False, 2), (2, True, 0)]
    people = spark.createDataFrame([(1, "a"), (1, "a2"), (2, "b")], "attendee_id long, name string")
    attendance = spark.createDataFrame([(5, 1), (6, 1), (6, 2)], "show_id long, attendee_id long")
    ids = spark.createDataFrame([(1,), (1,), (3,)], "attendee_id long")
    report, left, kids = ig.cascade_delete(ids, people, attendance, "attendee_id")
    assert sorted(tuple(r) for r in report.collect()) == [(1, 2, 2), (3, 0, 0)]
    assert [r.attendee_id for r in left.collect()] == [2] and kids.count() == 1
    acts = spark.createDataFrame([(1,), (2,), (1001,)], "activity_id long")
    mapping = ig.key_mapping(acts, "activity_id", F.col("activity_id") + 1000)
    assert sorted(tuple(r) for r in mapping.collect()) == [(2, 1002), (1001, 2001)]
    moved = ig.rekey(shows.withColumn("activity_id", F.lit(2).cast("long")), "activity_id", mapping)
    assert {r.activity_id for r in moved.collect()} == {1002}


def test_existing_keys_and_strict_mode(spark):
    existing = spark.createDataFrame([(1, "a")], "attendee_id long, name string")
    new = spark.createDataFrame([(1, "b"), (2, "c")], "attendee_id long, name string")
    clash = ig.conflicts_with_existing(new, existing, ["attendee_id"]).collect()
    assert [(r.attendee_id, r.name) for r in clash] == [(1, "b")]
    ig.require_no_failures(ig.check_contacts(new.withColumn("phone", F.lit(None).cast("string"))
                                             .withColumn("email", F.lit(None).cast("string")))
                           .filter("reason IS NOT NULL"), "attendees")
    bad = spark.createDataFrame([(3, "d", "12", None)], "attendee_id long, name string, phone string, email string")
    try:
        ig.require_no_failures(ig.check_contacts(bad).filter("reason IS NOT NULL"), "attendees")
    except ig.RuleViolation:
        return
    raise AssertionError("strict mode must raise")


def test_unique_keys_take_one_row_per_key(spark):
    rows = spark.createDataFrame([(1, "a", None), (1, "a", None), (2, "a", None), (2, "a", 5), (3, "a", 5), (3, "b", 5), (4, "a", 5), (5, None, 1), (5, None, 1)],
                                 "id long, name string, size int")
    found = ig.duplicate_keys("rows", rows, ["id"])
    assert sorted(map(tuple, found.collect())) == [("rows", "1", 2, False), ("rows", "2", 2, True), ("rows", "3", 2, True), ("rows", "5", 2, False)]
    # Distinct whole rows would have to be brought together first.
    assert ig.duplicate_keys("rows", rows, ["id"])._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
