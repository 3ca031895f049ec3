"""Cleaning, typing, deduplication and the extract on hand-made movie lines."""

from pyspark.sql import functions as F

from marquee.operators import movies as mv
from marquee.sources import extract as ex
from marquee.sources.tables import SCHEMAS

NBSP = "\u00a0"


def raw_rows(spark, rows):
    """Made-up raw movie lines for the test, missing columns null."""
    cols = SCHEMAS["movie_rows"].fieldNames()
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, SCHEMAS["movie_rows"])


def test_clean_types_and_first_line_wins(spark):
    raw = raw_rows(spark, [
        dict(line_no=1, movie_title="300" + NBSP, title_year="2006", budget="65000000", imdb_score="7.7",
             movie_imdb_link="http://x/tt1/?ref_=fn_tt_tt_1", director_name="Zack"),
        dict(line_no=2, movie_title="300" + NBSP + "  ", title_year="2006", budget="1", imdb_score="1.0",
             movie_imdb_link="http://x/tt1/?ref_=fn_tt_tt_2", director_name="Other"),
        dict(line_no=3, movie_title="No Year" + NBSP, title_year=None, budget="2.5e6", imdb_score="x",
             movie_imdb_link="l3"),
        dict(line_no=4, movie_title="No Year" + NBSP, title_year=None, budget="1.5", movie_imdb_link="l4"),
        dict(line_no=5, movie_title="Big" + NBSP, title_year=" 1999", budget="3000000000", movie_imdb_link="l5"),
    ])
    clean = {(r.movie_title, r.title_year): r for r in mv.clean_movies(raw).collect()}
    assert set(clean) == {("300", 2006), ("No Year", None), ("Big", None)}
    first = clean[("300", 2006)]
    assert (first.line_no, first.director_name, first.budget, first.movie_imdb_link) == (1, "Zack", 65000000,
                                                                                           "http://x/tt1/")
    assert clean[("No Year", None)].line_no == 3 and clean[("No Year", None)].budget is None
    assert clean[("Big", None)].budget == 3000000000


def test_search_rounds_half_to_even(spark):
    raw = raw_rows(spark, [dict(line_no=1, movie_title="Victory" + NBSP, num_critic_for_reviews="2.5",
                                movie_imdb_link="a"),
                           dict(line_no=2, movie_title="Victor" + NBSP, num_critic_for_reviews="3.5",
                                movie_imdb_link="b"),
                           dict(line_no=3, movie_title="victor", num_critic_for_reviews=None, movie_imdb_link="c")])
    got = sorted(tuple(r) for r in mv.search_titles(raw, "Victor").collect())
    assert got == [(1, "Victory", 2), (2, "Victor", 4)]


def test_top_directors_keeps_all_ties_and_skips_unknown(spark):
    raw = raw_rows(spark, [dict(line_no=i, movie_title=f"m{i}", director_name=d, movie_imdb_link="x")
                           for i, d in enumerate(["a", "b", "a", "b", None, None, None])])
    got = sorted(tuple(r) for r in mv.top_directors(raw, "lines").collect())
    assert got == [("a", 2), ("b", 2)]


def test_movies_per_year_zero_fills(spark):
    movies = spark.createDataFrame([(2001,), (2001,), (2003,), (None,)], "title_year int")
    got = [tuple(r) for r in mv.movies_per_year(spark, movies, 2000, 2003).orderBy("year").collect()]
    assert got == [(2000, 0), (2001, 2), (2002, 0), (2003, 1)]


def test_nested_collaborations_use_marker_for_unknown_director(spark):
    movies = spark.createDataFrame([("A", "D1"), ("A", "D1"), ("A", None), (None, "D2")],
                                   "actor_1_name string, director_name string")
    got = {r.actor: dict(r.directors) for r in mv.collaborations_nested(movies).collect()}
    assert got == {"A": {"D1": 2, "-1": 1}, None: {"D2": 1}}


def test_extract_round_trip_keeps_text_exactly(spark, scratch):
    movies = spark.createDataFrame(
        [("A|B", "None", 1999, "New Line", 10), ("trail  ", None, None, "", 2 ** 40),
         ('say "hi"', "es", 2000, " lead", None), ("Café", "-1", 1, "c", 5)],
        "movie_title string, language string, title_year int, country string, budget bigint")
    ex.write_extract(movies, f"{scratch}/extract")
    back = sorted(tuple(r) for r in ex.read_extract(spark, f"{scratch}/extract").collect())
    assert back == sorted([("A|B", "None", "1999", "New Line", "10"), ("trail  ", "-1", "-1", "", "1099511627776"),
                           ('say "hi"', "es", "2000", " lead", "-1"), ("Café", "-1", "1", "c", "5")])


def test_extract_reader_drops_short_lines(spark, scratch):
    with open(f"{scratch}/lines.csv", "w") as f:
        f.write("a|b|c\nx|y|1|z|2\n")
    assert [tuple(r) for r in ex.read_extract(spark, scratch).collect()] == [("x", "y", "1", "z", "2")]


def test_budget_totals_skip_unknowns_and_exceed_int(spark):
    extract = spark.createDataFrame([("t1", "en", "1", "US", "2147483647"), ("t2", "en", "2", "US", "10"),
                                     ("t3", "-1", "3", "US", "5"), ("t4", "None", "4", "UK", "7"),
                                     ("t5", "en", "5", "US", "-1")], "title string, language string, "
                                    "year string, country string, budget string")
    got = sorted(tuple(r) for r in mv.budget_totals(extract).collect())
    assert got == [("None", "UK", 7), ("en", "US", 2147483657)]
    line = ex.keyed_total_lines(mv.budget_totals(extract).filter(F.col("language") == "en"),
                                ["language", "country"], "total_budget").first().value
    assert line == '["en","US"]\t2147483657'


def test_first_urls_in_line_order(spark):
    movies = spark.createDataFrame([(30, "c"), (10, "a"), (20, "b")], "line_no long, movie_imdb_link string")
    assert [tuple(r) for r in mv.first_urls(movies, 2).orderBy("position").collect()] == [(1, "a"), (2, "b")]


def test_extract_keeps_line_breaks_and_drops_short_lines_for_any_columns(spark, scratch):
    titles = ["two\nlines", "back\\nslash", "a\\\r\\\\n|\"q\"", " plain "]
    movies = spark.createDataFrame([(t, "en", 1999, "US", 5) for t in titles],
                                   "movie_title string, language string, title_year int, country string, budget long")
    ex.write_extract(movies, f"{scratch}/extract")
    back = ex.read_extract(spark, f"{scratch}/extract")
    assert sorted(r.title for r in back.collect()) == sorted(titles)
    spark.createDataFrame([("x|y|1|z|2",), ("short|line",)], "value string").write.text(f"{scratch}/lines")
    lines = ex.read_extract(spark, f"{scratch}/lines")
    assert (lines.count(), lines.select("title").count(), len(lines.select("title").collect())) == (1, 1, 1)
