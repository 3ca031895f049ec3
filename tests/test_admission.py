"""Admission against a plain sequential walk over the requests."""

import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from marquee.operators import admission
from marquee.plans.integrity import _decided_requests


def walk(requests, capacity, people):
    """Decide requests one by one in request_id order, as row triggers would."""
    seen, taken, admitted, out = set(), {}, set(), {}
    for rid, show, person in sorted(requests):
        if rid in seen:
            continue
        seen.add(rid)
        if capacity.get(show) is None or capacity[show] < 1:
            out[rid] = (show, person, False, "unknown_show")
        elif person not in people:
            out[rid] = (show, person, False, "unknown_attendee")
        elif (show, person) in admitted:
            out[rid] = (show, person, False, "duplicate")
        elif taken.get(show, 0) >= capacity[show]:
            out[rid] = (show, person, False, "full")
        else:
            admitted.add((show, person))
            taken[show] = taken.get(show, 0) + 1
            out[rid] = (show, person, True, None)
    return sorted((rid, *v) for rid, v in out.items())


def frames(spark, requests, capacity, people):
    shows = spark.createDataFrame([(s, 100 + s) for s in capacity], "show_id long, venue_id long")
    venues = spark.createDataFrame([(100 + s, c) for s, c in capacity.items()], "venue_id long, capacity int")
    att = spark.createDataFrame([(p,) for p in people], "attendee_id long")
    req = spark.createDataFrame(requests, "request_id long, show_id long, attendee_id long")
    return req, shows, venues, att


request = st.tuples(st.integers(0, 60), st.integers(0, 4), st.integers(0, 7))


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(requests=st.lists(request, max_size=40),
       caps=st.lists(st.one_of(st.none(), st.integers(-1, 5)), min_size=4, max_size=4))
def test_admission_equals_sequential_walk(spark, requests, caps):
    # Copies of a request id must be identical rows, so keep one tuple per id.
    by_id = {}
    for rid, show, person in requests:
        by_id.setdefault(rid, (rid, show, person))
    requests = list(by_id.values()) + list(by_id.values())[:3]
    capacity = {s: c for s, c in enumerate(caps) if c is not None} or {0: 1}
    people = {0, 1, 2, 3, 4, 5}
    requests = requests or [(0, 0, 0)]
    expected = walk(requests, capacity, people)
    req, shows, venues, att = frames(spark, requests, capacity, people)
    for block in (4, 1 << 16):
        got = admission.admit(req, shows, venues, att, block_size=block)
        rows = sorted(tuple(r) for r in got.collect())
        assert rows == expected


def test_prefix_law_and_capacity(spark):
    requests = [(i, 0, i % 9) for i in range(1, 40)] + [(50, 0, 3), (51, 1, 1)]
    capacity = {0: 5, 1: 1}
    req, shows, venues, att = frames(spark, requests, capacity, set(range(9)))
    got = admission.admit(req, shows, venues, att, block_size=3).filter("admitted").collect()
    seated = sorted(r.request_id for r in got if r.show_id == 0)
    assert seated == [1, 2, 3, 4, 5]
    assert [r.request_id for r in got if r.show_id == 1] == [51]


def test_prior_batches_take_seats(spark):
    capacity = {0: 3}
    first = [(1, 0, 1), (2, 0, 2)]
    later = [(3, 0, 1), (4, 0, 3), (5, 0, 4)]
    req, shows, venues, att = frames(spark, later, capacity, {1, 2, 3, 4})
    prior = spark.createDataFrame([(0, 1), (0, 2)], "show_id long, attendee_id long")
    got = sorted(tuple(r) for r in admission.admit(req, shows, venues, att, prior_admitted=prior).collect())
    assert got == walk(first + later, capacity, {1, 2, 3, 4})[2:]


def test_rank_in_group_is_dense_across_blocks(spark):
    df = spark.createDataFrame([(0 if i % 3 else 1, i * 7) for i in range(200)], "g long, o long")
    ranked = admission.rank_in_group(df, "g", "o", block_size=16).collect()
    for g in (0, 1):
        mine = sorted((r.o, r.rank) for r in ranked if r.g == g)
        assert [rank for _, rank in mine] == list(range(1, len(mine) + 1))


def test_hot_show_is_ranked_across_tasks(spark):
    # A third of all requests target one show.
    requests = [(i, 0 if i % 3 == 0 else 1 + i % 50, i) for i in range(1, 9001)]
    capacity = {s: 2000 for s in range(51)}
    people = set(range(1, 9001))
    req, shows, venues, att = frames(spark, requests, capacity, people)
    got = sorted(tuple(r) for r in admission.admit(req, shows, venues, att, block_size=128).collect())
    assert got == walk(requests, capacity, people)
    firsts = req.filter("show_id = 0").select("show_id", "request_id")
    # Small test data would be coalesced into one task; keep the shuffle's own partitions.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        ranked = admission.rank_in_group(firsts, "show_id", "request_id", block_size=128)
        per_task = ranked.groupBy(F.spark_partition_id().alias("p")).count().collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert max(r["count"] for r in per_task) < firsts.count() / 2


def test_first_in_group_keeps_the_ranked_prefix(spark):
    # Groups of different sizes, orders with gaps, and limits below zero, on
    # block edges, inside a block and past the group's size.
    limits = {0: -1, 1: 0, 2: 16, 3: 17, 4: 31, 5: 1000, 6: 48}
    rows = [(g, g * 1000 + i * (1 + g % 3), limits[g]) for g in limits for i in range(20 + 7 * g)]
    df = spark.createDataFrame(rows, "g long, o long, lim long")
    got = sorted((r.g, r.o) for r in admission.first_in_group(df, "g", "o", "lim", block_size=16).collect())
    expected = []
    for g, lim in limits.items():
        mine = sorted(o for gg, o, _ in rows if gg == g)
        expected += [(g, o) for o in mine[:max(lim, 0)]]
    assert got == sorted(expected)


def tables_of_one_show(spark):
    return {"shows": spark.createDataFrame([(1, 1)], "show_id long, venue_id long"),
            "venues": spark.createDataFrame([(1, 2)], "venue_id long, capacity long"),
            "attendees": spark.createDataFrame([(a,) for a in range(5)], "attendee_id long")}


def shuffles_by_request(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(request_id")


def test_loaded_requests_are_gathered_once(spark):
    asked = "request_id long, show_id long, attendee_id long, requested_at timestamp_ntz"
    at = datetime.datetime(2024, 1, 1)
    requests = spark.createDataFrame([(1, 1, 0, at), (2, 1, 1, at), (2, 1, 1, at), (3, 1, 2, at), (4, 1, 3, at)], asked)
    stored = spark.createDataFrame([(0, 1, 0, at)], asked)
    got = _decided_requests(requests, stored, tables_of_one_show(spark))
    assert shuffles_by_request(got) == 1
    assert {(r.request_id, r.copies, r.reason, r.outcome) for r in got.collect()} == {
        (1, 1, "duplicate", "quarantine"), (2, 1, None, "accepted"), (2, 1, "repeated_request", "quarantine"),
        (3, 1, "full", "quarantine"), (4, 1, "full", "quarantine")}


def test_requests_without_copies_are_not_gathered(spark):
    requests = spark.createDataFrame([(1, 1, 0), (2, 1, 0), (3, 1, 1), (4, 1, 2)], "request_id long, show_id long, attendee_id long")
    got = admission.admit(requests, **tables_of_one_show(spark), repeated=False)
    assert shuffles_by_request(got) == 0
    assert {(r.request_id, r.reason) for r in got.collect()} == {(1, None), (2, "duplicate"), (3, None), (4, "full")}
