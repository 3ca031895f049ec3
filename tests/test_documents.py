"""Document repair, unnesting and rankings on hand-made documents."""

from pyspark.sql import functions as F

from marquee.operators import documents as dc
from marquee.sources.tables import SCHEMAS

# Made-up film documents for the test.
DOCS = [
    ("01", "A", 1990, ["and"], []),
    ("02", "B", 1990, ["x", "and", "x", "and"], ["Drama", "Action"]),
    ("03", "C", None, None, None),
    ("04", "D", 1999, [], ["Action"]),
    ("05", "D", 1999, ["y", "x"], ["Drama"]),
    ("06", "E", 1999, ["x", "y"], ["Action", "Drama"]),
]


def docs(spark):
    return spark.createDataFrame(DOCS, SCHEMAS["movie_docs"])


def test_repair_removes_stray_then_marks_empty(spark):
    got = {r._id: (r.cast, r.genres) for r in dc.repair(docs(spark)).collect()}
    assert got["01"] == (["Undefined"], ["Undefined"])
    assert got["02"] == (["x", "x"], ["Drama", "Action"])
    assert got["03"] == (None, None)
    assert got["04"] == (["Undefined"], ["Action"])


def test_repair_is_idempotent(spark):
    once = dc.repair(docs(spark))
    assert sorted(map(tuple, dc.repair(once).collect())) == sorted(map(tuple, once.collect()))


def test_counts(spark):
    d = docs(spark)
    assert d.transform(dc.count_containing).first().documents == 2
    assert tuple(dc.count_empty(d).first()) == (2, 1)


def test_unwind_ids_are_parent_and_position(spark):
    actors = dc.unwind(dc.repair(docs(spark)), "cast")
    got = sorted((r._id, r.cast) for r in actors.collect())
    assert ("02:1", "x") in got and ("01:0", "Undefined") in got
    assert not any(i.startswith("03") for i, _ in got)


def test_delete_first_removes_exactly_one(spark):
    left = dc.delete_first(docs(spark), F.col("year") == 1999)
    assert sorted(r._id for r in left.collect()) == ["01", "02", "03", "05", "06"]
    none = dc.delete_first(docs(spark), F.col("year") == 1800)
    assert none.count() == len(DOCS)


def test_rankings_break_ties_by_key(spark):
    genres = dc.unwind(dc.repair(docs(spark)), "genres")
    actors = dc.unwind(dc.repair(docs(spark)), "cast")
    assert [tuple(r) for r in dc.top_actors(actors, 2).collect()] == [(1, "x", 4), (2, "y", 2)]
    top = dc.top_actors_for_genre(genres, "Action", 5).collect()
    assert [(r.actor, r.films) for r in top] == [("x", 3), ("Undefined", 1), ("y", 1)]
    casts = dc.top_casts_for_genre(genres, "Action", 5).collect()
    assert [r.cast for r in casts][:2] == [["Undefined"], ["x", "x"]]
    busiest = dc.year_by_count(docs(spark), busiest=True).first()
    assert (busiest.year, busiest.documents) == (1999, 3)
    quietest = dc.year_by_count(docs(spark), busiest=False).first()
    assert (quietest.year, quietest.documents) == (None, 1)


def test_append_adds_one_row_with_missing_fields_null(spark):
    new = spark.createDataFrame([("99", "New")], "_id string, title string")
    out = dc.append(docs(spark), new)
    assert out.count() == len(DOCS) + 1
    assert out.filter("_id = '99'").first().cast is None


def test_years_with_ties(spark):
    d = spark.createDataFrame([("1", "a", 1990, None, None), ("2", "b", 1991, None, None),
                               ("3", "c", 1991, None, None), ("4", "d", 1990, None, None)], SCHEMAS["movie_docs"])
    assert sorted(r.year for r in dc.year_by_count(d, True, with_ties=True).collect()) == [1990, 1991]
    assert [r.year for r in dc.year_by_count(d, True).collect()] == [1990]
