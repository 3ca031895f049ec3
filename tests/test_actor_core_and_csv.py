"""Cores of the actor network against plain peeling, the movie CSV import, and flags of touched shows."""

from itertools import combinations

import pytest

from marquee.operators.core import core_numbers
from marquee.operators.reports import refresh_sold_out
from marquee.plans import graph, movies
from marquee.sources.tables import MOVIE_CSV_COLUMNS, read_table


def peeled(neighbours):
    """Core of each member, by removing whoever has the fewest links left."""
    left, cores, deepest = {a: set(b) for a, b in neighbours.items()}, {}, 0
    while left:
        weakest = min(left, key=lambda a: len(left[a]))
        deepest = max(deepest, len(left[weakest]))
        cores[weakest] = deepest
        for other in left.pop(weakest):
            left[other].discard(weakest)
    return cores


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_cores_equal_peeling(spark, request, tables):
    folder, neighbours = request.getfixturevalue(tables), {}
    for row in read_table(spark, folder, "movie_rows").collect():
        cast = {row.actor_1_name, row.actor_2_name, row.actor_3_name} - {None}
        for actor in cast:
            neighbours.setdefault(actor, set())
        for a, b in combinations(cast, 2):
            neighbours[a].add(b)
            neighbours[b].add(a)
    cores = peeled(neighbours)
    got = {(r.actor, r.links, r.core) for r in graph.actor_core(spark, folder).collect()}
    assert got == {(a, len(b), cores[a]) for a, b in neighbours.items()}


def test_cores_of_a_long_chain(spark, scratch):
    # Members of the chain change one by one, from its loose end up to the group that holds it.
    chain = [(f"c{n:02}", f"c{n + 1:02}") for n in range(12)]
    pairs = chain + list(combinations(["c12", "x", "y", "z"], 2)) + [("c00", "left"), ("alone", "alone")]
    neighbours = {}
    for a, b in pairs:
        neighbours.setdefault(a, set()).update({b} - {a})
        neighbours.setdefault(b, set()).update({a} - {b})
    links = spark.createDataFrame([(a, b) for a in neighbours for b in neighbours[a]], "id string, other string")
    members = spark.createDataFrame([(a,) for a in neighbours], "id string")
    cores = peeled(neighbours)
    got = {tuple(r) for r in core_numbers(members, links, scratch).collect()}
    assert got == {(a, len(b), cores[a]) for a, b in neighbours.items()}
    assert {kind for _, kind in spark.read.parquet(f"{scratch}/links").dtypes} == {"bigint"}    # names are not moved in every round


def test_movie_csv_import_keeps_every_line_as_it_is(spark, scratch):
    # Made-up values that are easily changed on the way.
    values = [" outer ", "a,b", 'say "x"', "back\\slash", "two\nlines", "crlf\r\nhere", "a|b", "no-break ", "123.0", "", "é"]
    for part in range(2):
        with open(f"{scratch}/part-{part}.csv", "w", encoding="utf-8", newline="") as f:
            f.write(",".join(MOVIE_CSV_COLUMNS) + "\n")
            for value in values:
                quoted = '"' + value.replace('"', '""') + '"' if value else ""
                f.write(",".join([quoted, str(part), *["7"] * 17]) + "\n")
    got = movies.import_movie_csv(spark, scratch, f"{scratch}-out").orderBy("position").collect()
    assert [(r.position, r.color, r.director_name) for r in got] == [
        (n + 1, value or None, str(n // len(values))) for n, value in enumerate(values * 2)]
    assert dict(spark.read.parquet(f"{scratch}-out/typed").dtypes)["budget"] == "int"


def test_only_touched_shows_are_counted(spark):
    attendance = spark.createDataFrame([(1, 1), (1, 2), (2, 1)], "show_id long, attendee_id long")
    shows = spark.createDataFrame([(1, 1, False), (2, 1, False)], "show_id long, venue_id long, sold_out boolean")
    venues = spark.createDataFrame([(1, 2)], "venue_id long, capacity int")
    touched = spark.createDataFrame([(1,), (1,), (9,)], "show_id long")
    assert [tuple(r) for r in refresh_sold_out(attendance, shows, venues, touched).collect()] == [(1, 2, 2, True, False, True)]
