"""Title links against comparing all titles, and booking curves against SQL and hand-worked days."""

import datetime
import os
import random
import unicodedata

import pytest

from marquee.operators.booking_curve import booking_curve
from marquee.operators.title_links import link_titles
from marquee.plans import events, movies
from tests.helpers import duck_tables, rows_of, sql_rows


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_links_equal_comparing_all_titles(spark):
    pick = random.Random(8)
    # Made-up titles, with slips, other case, outer spaces and decomposed accents.
    titles = ["".join(pick.choices("abé ", k=n)) for n in (1, 3, 7, 8, 9, 12, 14) for _ in range(7)]

    def slip(title):
        letters = list(title)
        for _ in range(pick.randrange(4)):
            at = pick.randrange(len(letters) + 1)
            letters[at:at + pick.randrange(2)] = pick.choice(["", "a", "É"])
        return pick.choice([str, str.upper, lambda t: f"  {t} ", lambda t: unicodedata.normalize("NFD", t)])("".join(letters))

    movies = [(n, t, pick.choice([None, 1999, 2000])) for n, t in enumerate(titles)]
    docs = [(f"d{n}", slip(pick.choice(titles)), pick.choice([None, 1999, 2000])) for n in range(400)]

    def compared(title):
        return unicodedata.normalize("NFC", title).lower().strip(" ")

    want = []
    for _, title, year in movies:
        found = []
        for doc, other, other_year in docs:
            a, b = compared(title), compared(other)
            distance = edits(a, b) if year == other_year else 9
            if distance == 0 or (distance <= 2 and min(len(a), len(b)) >= 8):
                found.append((distance, doc))
        distance, doc = min(found, default=(None, None))
        want.append((title, year, doc, distance))
    got = link_titles(spark.createDataFrame(movies, "line_no long, movie_title string, title_year int"),
                      spark.createDataFrame(docs, "_id string, title string, year int"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    assert {distance for *_, distance in want} == {None, 0, 1, 2}


def test_titles_are_not_broadcast(spark, small_dir):
    plan = movies.film_title_links(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_changes_at_one_instant_count_as_one(spark):
    day = datetime.datetime(2024, 3, 1, 10)
    later = day + datetime.timedelta(1)
    seats = spark.createDataFrame([(1, day, later), (1, later, None), (1, day, day + datetime.timedelta(hours=1)), (2, day, None)],
                                  "show_id long, taken_at timestamp_ntz, returned_at timestamp_ntz")
    assert sorted(map(tuple, booking_curve(seats).collect())) == [
        (1, day.date(), 2, 1, 1, 2), (1, later.date(), 1, 1, 1, 2), (2, day.date(), 1, 0, 1, 1)]


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_booking_curve_matches_sql(spark, tables):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], tables)
    assert rows_of(events.show_booking_curve(spark, folder)) == sql_rows(duck_tables(folder), events.SHOW_BOOKING_CURVE_SQL)
