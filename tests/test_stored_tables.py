"""Later deliveries to stored tables: attendance updated show by show, and all seven event tables."""

import datetime
import random
from decimal import Decimal

import pytest

from marquee.plans import attendance
from marquee.plans.integrity import append_delivery, load_delivery, stored_tables
from marquee.sources.tables import EVENT_TABLES, SCHEMAS, read_table

PEOPLE = 30
FEE = Decimal(5)
CAPACITY = {1: 4, 2: 9, 3: 20, 4: None}          # of venues; shows 0-11 take place at venue show % 5, and venue 0 is unknown


def walk(pairs, requests, cancellations):
    """Take requests one by one, then remove what was cancelled."""
    held, added = set(pairs), set()
    for _, show, person in sorted(requests):
        free = (CAPACITY.get(show % 5) or 0) - sum(s == show for s, _ in held)
        if show < 12 and person < PEOPLE and (show, person) not in held and free > 0:
            held.add((show, person))
            added.add((show, person))
    removed = held & set(cancellations)
    return held - removed, added, removed


def test_updates_equal_taking_requests_one_by_one(spark, scratch):
    pick = random.Random(6)
    shows = spark.createDataFrame([(s, s % 5) for s in range(12)], "show_id long, venue_id long")
    venues = spark.createDataFrame(list(CAPACITY.items()), "venue_id long, capacity int")
    attendees = spark.createDataFrame([(p,) for p in range(PEOPLE)], "attendee_id long")
    held = {(s, p) for s in (1, 2, 3) for p in pick.sample(range(PEOPLE), CAPACITY[s] - 1)}
    attendance.store(spark.createDataFrame(sorted(held), "show_id long, attendee_id long"), f"{scratch}/store")
    updates = []
    for number in range(3):
        some = range(14) if number else range(7)
        requests = [(100 * number + i, pick.choice(some), pick.randrange(PEOPLE + 2)) for i in range(80)]
        cancellations = [pick.choice(sorted(held)) for _ in range(6)] + [(s, p) for _, s, p in requests[:9]] + [(13, 1)]
        given = (spark.createDataFrame(requests + requests[:5], "request_id long, show_id long, attendee_id long"),
                 spark.createDataFrame(cancellations, "show_id long, attendee_id long"), shows, venues, attendees, updates)
        before, (held, added, removed) = held, walk(held, requests, cancellations)
        want = {(s, *(sum(x == s for x, _ in pairs) for pairs in (before, added, removed, held)),
                 None if CAPACITY.get(s % 5) is None else sum(x == s for x, _ in held) == CAPACITY[s % 5]) for s, _ in added | removed}
        out = f"{scratch}/update{number}"
        for _ in range(2):                       # the second time finds everything done
            assert set(map(tuple, attendance.update(spark, f"{scratch}/store", *given, out_dir=out).collect())) == want
        updates = [*updates, out]
        assert sorted(map(tuple, attendance.stored_pairs(spark, f"{scratch}/store", updates).collect())) == sorted(held)
        counts = {r.show_id: r.attendees for r in attendance.stored_counts(spark, f"{scratch}/store", updates).collect() if r.attendees}
        assert counts == {s: sum(x == s for x, _ in held) for s, _ in held}


def test_an_update_scans_only_the_buckets_it_touches(spark, scratch):
    pairs = spark.range(2000).selectExpr("id as show_id", "id as attendee_id")
    attendance.store(pairs, scratch)
    some = attendance.stored_pairs(spark, scratch, buckets=[3])
    assert 0 < some.count() < 40 and "PartitionFilters: [isnotnull(bucket" in some._jdf.queryExecution().toString()


def tables(spark, **rows):
    return {name: spark.createDataFrame(rows.get(name, []), SCHEMAS[name]) for name in EVENT_TABLES}


def test_a_delivery_is_checked_against_stored_rows(spark, scratch):
    day = datetime.datetime(2024, 5, 1)
    first = tables(spark, venues=[(1, 2, "a", "t", None, None)], activities=[(1, "play", None, day)], artists=[(1, "Al", None)],
                   attendees=[(p, "p", None, None, day) for p in (1, 2, 3)], shows=[(1, "s", None, day, None, 1, 1, None)],
                   attendance=[(1, 1, 1, day), (1, 1, 1, day)], bookings=[(1, 1, FEE)])
    load_delivery(spark, first, f"{scratch}/first")
    later = tables(spark, venues=[(1, 9, "other", "t", None, None), (2, 1, "b", "t", None, None)], artists=[(2, "Bo", None)],
                   shows=[(2, "new", None, day, None, 2, 1, None), (3, "early", None, day - datetime.timedelta(1), None, 1, 1, None),
                          (4, "lost", None, day, None, 7, 1, None)],
                   attendance=[(2, 1, 1, day), (3, 1, 2, day), (4, 1, 3, day), (5, 2, 3, day), (6, 4, 1, day)], bookings=[(1, 2, FEE), (1, 1, FEE + 1)])
    want = {("venues", "stored_key", 1), ("venues", None, 1), ("artists", None, 1), ("shows", None, 1), ("shows", "before_activity", 1),
            ("shows", "missing_venues", 1), ("attendance", "duplicate", 1), ("attendance", None, 2), ("attendance", "full", 1),
            ("attendance", "unknown_show", 1), ("bookings", None, 1), ("bookings", "stored_key", 1)}
    assert set(map(tuple, append_delivery(spark, [f"{scratch}/first"], later, f"{scratch}/later").collect())) == want
    held = stored_tables(spark, f"{scratch}/first", f"{scratch}/later")
    assert {(r.request_id, r.requested_at) for r in held["attendance"].collect()} == {(1, day), (3, day), (5, day)}
    assert {r.venue_id: r.capacity for r in held["venues"].collect()} == {1: 2, 2: 1}


def test_delivering_twice_adds_nothing_and_a_stopped_run_continues(spark, small_dir, scratch):
    given = {name: read_table(spark, small_dir, name) for name in EVENT_TABLES}
    whole = load_delivery(spark, given, f"{scratch}/first")
    again = append_delivery(spark, [f"{scratch}/first"], given, f"{scratch}/again")
    assert again.where("reason IS NULL").isEmpty()
    # A run that was stopped after two tables: they are taken as they are.
    for name in ("venues", "artists"):
        stopped = spark.read.parquet(f"{scratch}/first/{name}")
        stopped.write.partitionBy("outcome").parquet(f"{scratch}/stopped/{name}")
    with pytest.raises(Exception, match="published"):
        stored_tables(spark, f"{scratch}/stopped")
    assert sorted(map(str, load_delivery(spark, given, f"{scratch}/stopped").collect())) == sorted(map(str, whole.collect()))
