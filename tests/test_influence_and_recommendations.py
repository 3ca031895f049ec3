"""Influence scores against a dense solution, and audience overlap against plain sets."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from marquee.operators.graph import build_graph
from marquee.operators.influence import influence
from marquee.operators.recommendations import similar_activities
from marquee.plans import events
from marquee.sources.tables import read_table
from tests.helpers import duck_tables, rows_of, sql_rows


def dense_scores(ids, links, follow=0.85):
    place, n = {v: i for i, v in enumerate(ids)}, len(ids)
    moves = np.zeros((n, n))
    for a, b in links:
        moves[place[a], place[b]] = moves[place[b], place[a]] = 1
    count = moves.sum(axis=0)
    moves = np.where(count > 0, moves / np.maximum(count, 1), 1 / n)
    return dict(zip(ids, np.linalg.solve(np.eye(n) - follow * moves, np.full(n, (1 - follow) / n))))


def check_influence(vertices, edges, folder):
    want = dense_scores([r.id for r in vertices.collect()], [tuple(r) for r in edges.collect()])
    got = {r.id: r.score for r in influence(vertices, edges, folder).collect()}
    assert got.keys() == want.keys() and abs(sum(got.values()) - 1) < 1e-4
    assert max(abs(got[i] / want[i] - 1) for i in want) < 2e-4


def test_influence_equals_a_dense_solution(spark, scratch):
    pick = random.Random(2)
    # A hub that is in every other film, a separate pair, and films without actors.
    links = {(f"movie:{f}", f"actor:{pick.randrange(40)}") for f in range(60) for _ in range(3)}
    links |= {(f"movie:{f}", "actor:hub") for f in range(0, 60, 2)} | {("movie:apart", "actor:apart")}
    ids = sorted({v for link in links for v in link} | {f"movie:empty{i}" for i in range(30)})
    check_influence(spark.createDataFrame([(i,) for i in ids], "id string"),
                    spark.createDataFrame(sorted(links), "src string, dst string"), scratch)


def test_influence_on_the_movie_rows(spark, odd_dir, scratch):
    check_influence(*build_graph(read_table(spark, odd_dir, "movie_rows")), scratch)


def test_influence_without_links(spark, scratch):
    edges = spark.createDataFrame([], "src string, dst string")
    alone = spark.createDataFrame([("movie:a",), ("movie:b",)], "id string")
    assert {r.id: round(r.score, 9) for r in influence(alone, edges, f"{scratch}/a").collect()} == {"movie:a": 0.5, "movie:b": 0.5}
    assert influence(alone.limit(0), edges, f"{scratch}/b").count() == 0


@pytest.mark.parametrize("block", [200, 3])
def test_recommendations_equal_comparing_all_audiences(spark, block):
    pick = random.Random(4)
    shows = [(s, s % 23) for s in range(60)]
    pairs = {(s, pick.randrange(50)) for s in range(60) for _ in range(6)} | {(s, 99) for s in range(60)} | {(s, 98) for s in range(0, 60, 2)}
    audience = defaultdict(set)
    for show, person in pairs:
        audience[dict(shows)[show]].add(person)
    want = set()
    for a in audience:
        found = sorted((-len(audience[a] & audience[b]) / len(audience[a] | audience[b]), b) for b in audience if b != a and audience[a] & audience[b])
        want |= {(a, n + 1, b, len(audience[a] & audience[b]), -s) for n, (s, b) in enumerate(found[:5])}
    got = similar_activities(spark.createDataFrame(sorted(pairs), "show_id long, attendee_id long"),
                             spark.createDataFrame(shows, "show_id long, activity_id long"), block=block)
    assert sorted(map(tuple, got.collect())) == sorted(want)


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_recommendations_match_sql(spark, tables):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    assert rows_of(events.activity_recommendations(spark, folder)) == sql_rows(duck_tables(folder), events.ACTIVITY_RECOMMENDATIONS_SQL)


def test_recommendations_shuffle_people_not_meetings(spark):
    shows = spark.range(40).selectExpr("id as show_id", "id as activity_id")
    pairs = shows.crossJoin(spark.range(30).withColumnRenamed("id", "attendee_id")).select("show_id", "attendee_id")
    got = similar_activities(pairs, shows, meetings=5000)
    assert {(r.activity_id, r.rank, r.other_activity_id, r.shared, r.similarity) for r in got.collect()} == {
        (a, n + 1, b, 30, 1.0) for a in range(40) for n, b in enumerate([b for b in range(6) if b != a][:5])}
    after_meeting = got._jdf.queryExecution().executedPlan().toString().split("Generate inline")[0]
    assert "Window" in after_meeting and "Exchange" not in after_meeting
