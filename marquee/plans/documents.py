"""Film-document jobs: repair, unnesting, edits, counts and rankings.

``movie_docs`` is read with its declared schema.  The actors and genres
collections are the repaired documents unnested by cast and by genre; every
ranking over them plans as one aggregation and a top-k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import documents as dc
from marquee.operators import movies as mv
from marquee.session import new_run_dir
from marquee.sources.collections import read_documents
from marquee.sources.tables import SCHEMAS, read_table

AS_OF_YEAR = 2027
RECENT_YEARS = 20
DECADE = (1960, 1969)
DELETE_YEAR = 1999
TOP_K = 5
GENRE_FOR_YEARS = "Drama"
GENRE_FOR_ACTORS = "Action"
# The document appended by docs_append.
NEW_DOCUMENT = ("appended-000001", "How to Tame a Dragon", 2024, ["Lorin Vask", "Mael Corra"], ["Drama"])


def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movie_docs")


def _actors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dc.unwind(dc.repair(_docs(spark, tables_dir)), "cast")


def _genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dc.unwind(dc.repair(_docs(spark, tables_dir)), "genres")


def _write(spark: SparkSession, df: DataFrame, job: str, name: str, out_dir: str | None) -> DataFrame:
    out_dir = out_dir or new_run_dir(spark, job)
    df.write.mode("errorifexists").parquet(f"{out_dir}/{name}")
    return spark.read.parquet(f"{out_dir}/{name}")


def docs_merge_duplicates(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge documents stored under several ids into one per film; write and return the collection."""
    return _write(spark, dc.merge_copies(_docs(spark, tables_dir)), "docs_merge_duplicates", "movie_docs", out_dir)


def import_documents(spark: SparkSession, json_path: str, movie_rows: DataFrame, out_dir: str | None = None) -> DataFrame:
    """Load film documents from JSON Lines and add the films of the movie CSV that they lack.

    Writes and returns the enlarged collection; importing the same movies again adds nothing.
    """
    films = mv.clean_movies(movie_rows, ["movie_title", "title_year", "actor_1_name", "actor_2_name", "actor_3_name", "genres"])
    return _write(spark, dc.add_movies(read_documents(spark, json_path, "json"), films), "import_documents", "movie_docs", out_dir)


def find_by_title(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents titled like the one with the smallest _id."""
    return dc.find_by_first_title(_docs(spark, tables_dir))


def count_cast_with_and(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose cast holds the stray element 'and', before repair."""
    return dc.count_containing(_docs(spark, tables_dir))


def count_empty_arrays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with an empty cast once strays are removed, and with an empty genre list."""
    return dc.count_empty(_docs(spark, tables_dir))


def docs_append(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the collection enlarged by the new batch; return the written copy."""
    new = spark.createDataFrame([NEW_DOCUMENT], SCHEMAS["movie_docs"])
    return _write(spark, dc.append(_docs(spark, tables_dir), new), "docs_append", "movie_docs", out_dir)


def docs_delete_first(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the collection without the first (lowest _id) document of the year."""
    reduced = dc.delete_first(_docs(spark, tables_dir), F.col("year") == DELETE_YEAR)
    return _write(spark, reduced, "docs_delete_first", "movie_docs", out_dir)


def latest_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The greatest document year."""
    return dc.latest_year(_docs(spark, tables_dir))


def count_recent(spark: SparkSession, tables_dir: str, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    """Documents from the last twenty years counted back from ``as_of_year``."""
    return dc.count_recent(_docs(spark, tables_dir), as_of_year, RECENT_YEARS)


def docs_in_decade(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents of the 1960s."""
    return dc.count_in_years(_docs(spark, tables_dir), *DECADE)


def count_multi_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(title, year) groups of the genres collection with more than three distinct genres."""
    return dc.count_multi_genre(_genres(spark, tables_dir))


def busiest_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The year with the most documents; ties go to the smallest year."""
    return dc.year_by_count(_docs(spark, tables_dir), busiest=True)


def quietest_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The year with the fewest documents among years present; ties go to the smallest year."""
    return dc.year_by_count(_docs(spark, tables_dir), busiest=False)


def top_actors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most credited actors of the actors collection, Undefined left out."""
    return dc.top_actors(_actors(spark, tables_dir), TOP_K)


def largest_casts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five (title, year) groups with the most cast entries."""
    return dc.largest_casts(_actors(spark, tables_dir), TOP_K)


def longest_careers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five actors with the longest span between first and last film year."""
    return dc.longest_careers(_actors(spark, tables_dir), TOP_K)


def top_year_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five (year, genre) pairs with the most films."""
    return dc.top_year_genres(_genres(spark, tables_dir), TOP_K)


def most_versatile_actors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five actors credited in the most distinct genres, with the sorted genre set."""
    return dc.most_versatile_actors(_genres(spark, tables_dir), TOP_K)


def most_versatile_casts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The versatility ranking grouped by whole cast lists instead of actors."""
    return dc.most_versatile_casts(_genres(spark, tables_dir), TOP_K)


def most_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five (title, year) groups with the most distinct genres, with the set."""
    return dc.most_genres(_genres(spark, tables_dir), TOP_K)


def top_years_for_genre(spark: SparkSession, tables_dir: str, genre: str = GENRE_FOR_YEARS) -> DataFrame:
    """The five years with the most films of one genre."""
    return dc.top_years_for_genre(_genres(spark, tables_dir), genre, TOP_K)


def top_actors_for_genre(spark: SparkSession, tables_dir: str, genre: str = GENRE_FOR_ACTORS) -> DataFrame:
    """The five actors with the most films of one genre."""
    return dc.top_actors_for_genre(_genres(spark, tables_dir), genre, TOP_K)


def top_casts_for_genre(spark: SparkSession, tables_dir: str, genre: str = GENRE_FOR_ACTORS) -> DataFrame:
    """Films of one genre counted per whole cast list, top five."""
    return dc.top_casts_for_genre(_genres(spark, tables_dir), genre, TOP_K)


def movie_docs_repair(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Replace the collection with its repaired copy (written anew) and read it back."""
    return _write(spark, dc.repair(_docs(spark, tables_dir)), "movie_docs_repair", "movie_docs", out_dir)


def docs_unwind_cast(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the actors collection: one row per cast entry of the repaired documents."""
    return _write(spark, _actors(spark, tables_dir), "docs_unwind_cast", "actors", out_dir)


def docs_unwind_genres(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the genres collection: one row per genre entry of the repaired documents."""
    return _write(spark, _genres(spark, tables_dir), "docs_unwind_genres", "genres", out_dir)


# The repaired documents and the two unnested collections in SQL.
REPAIRED_CTE = """
WITH repaired AS (
  SELECT _id, title, year,
    CASE WHEN len(c) = 0 THEN ['Undefined'] ELSE c END AS "cast",
    CASE WHEN len(genres) = 0 THEN ['Undefined'] ELSE genres END AS genres
  FROM (SELECT *, list_filter("cast", lambda x: x IS DISTINCT FROM 'and') AS c FROM movie_docs)),
actors AS (
  SELECT _id || ':' || CAST(i AS VARCHAR) AS _id, title, year, "cast"[i + 1] AS "cast", genres
  FROM (SELECT *, unnest(generate_series(0, len("cast") - 1)) AS i FROM repaired)),
genre_rows AS (
  SELECT _id || ':' || CAST(i AS VARCHAR) AS _id, title, year, "cast", genres[i + 1] AS genres
  FROM (SELECT *, unnest(generate_series(0, len(genres) - 1)) AS i FROM repaired))
"""

FIND_BY_TITLE_SQL = """
SELECT * FROM movie_docs WHERE title = (SELECT title FROM movie_docs ORDER BY _id LIMIT 1)
"""
COUNT_CAST_WITH_AND_SQL = """SELECT count(*) FILTER (list_contains("cast", 'and')) AS documents FROM movie_docs"""
COUNT_EMPTY_ARRAYS_SQL = """
SELECT count(*) FILTER (len(list_filter("cast", lambda x: x IS DISTINCT FROM 'and')) = 0) AS empty_cast,
       count(*) FILTER (len(genres) = 0) AS empty_genres
FROM movie_docs
"""
DOCS_APPEND_SQL = """
SELECT * FROM movie_docs
UNION ALL SELECT 'appended-000001', 'How to Tame a Dragon', 2024, ['Lorin Vask', 'Mael Corra'], ['Drama']
"""
DOCS_DELETE_FIRST_SQL = """
SELECT * FROM movie_docs WHERE _id IS DISTINCT FROM (SELECT min(_id) FROM movie_docs WHERE year = 1999)
"""
LATEST_YEAR_SQL = "SELECT max(year) AS year FROM movie_docs"
COUNT_RECENT_SQL = "SELECT count(*) FILTER (year >= 2027 - 20) AS documents FROM movie_docs"
DOCS_IN_DECADE_SQL = "SELECT count(*) FILTER (year BETWEEN 1960 AND 1969) AS documents FROM movie_docs"
COUNT_MULTI_GENRE_SQL = REPAIRED_CTE + """
SELECT count(*) FILTER (n > 3) AS groups
FROM (SELECT title, year, count(DISTINCT genres) AS n FROM genre_rows GROUP BY title, year)
"""
BUSIEST_YEAR_SQL = """
SELECT year, count(*) AS documents FROM movie_docs GROUP BY year ORDER BY documents DESC, year ASC NULLS FIRST LIMIT 1
"""
QUIETEST_YEAR_SQL = """
SELECT year, count(*) AS documents FROM movie_docs GROUP BY year ORDER BY documents ASC, year ASC NULLS FIRST LIMIT 1
"""
TOP_ACTORS_SQL = REPAIRED_CTE + """
SELECT CAST(row_number() OVER (ORDER BY credits DESC, actor) AS INTEGER) AS rank, actor, credits FROM (
  SELECT "cast" AS actor, count(*) AS credits FROM actors WHERE "cast" IS DISTINCT FROM 'Undefined' GROUP BY 1)
ORDER BY rank LIMIT 5
"""
LARGEST_CASTS_SQL = REPAIRED_CTE + """
SELECT CAST(row_number() OVER (ORDER BY entries DESC, title ASC NULLS FIRST, year ASC NULLS FIRST) AS INTEGER)
       AS rank, title, year, entries
FROM (SELECT title, year, count(*) AS entries FROM actors GROUP BY title, year)
ORDER BY rank LIMIT 5
"""
LONGEST_CAREERS_SQL = REPAIRED_CTE + """
SELECT CAST(row_number() OVER (ORDER BY years DESC NULLS LAST, actor) AS INTEGER) AS rank, * FROM (
  SELECT "cast" AS actor, min(year) AS first_year, max(year) AS last_year, max(year) - min(year) AS years
  FROM actors WHERE "cast" IS DISTINCT FROM 'Undefined' GROUP BY 1)
ORDER BY rank LIMIT 5
"""
TOP_YEAR_GENRES_SQL = REPAIRED_CTE + """
SELECT CAST(row_number() OVER (ORDER BY films DESC, year ASC NULLS FIRST, genre) AS INTEGER) AS rank, * FROM (
  SELECT year, genres AS genre, count(*) AS films FROM genre_rows GROUP BY 1, 2)
ORDER BY rank LIMIT 5
"""
MOST_VERSATILE_ACTORS_SQL = REPAIRED_CTE + """
, sets AS (
  SELECT actor, CAST(count(DISTINCT genre) AS INTEGER) AS n_genres, list_sort(list(DISTINCT genre)) AS genres
  FROM (SELECT unnest("cast") AS actor, genres AS genre FROM genre_rows)
  WHERE actor IS DISTINCT FROM 'Undefined' GROUP BY actor)
SELECT CAST(row_number() OVER (ORDER BY n_genres DESC, actor) AS INTEGER) AS rank, * FROM sets
ORDER BY rank LIMIT 5
"""
MOST_VERSATILE_CASTS_SQL = REPAIRED_CTE + """
, sets AS (
  SELECT "cast", CAST(count(DISTINCT genres) AS INTEGER) AS n_genres, list_sort(list(DISTINCT genres)) AS genres
  FROM genre_rows WHERE NOT coalesce(list_contains("cast", 'Undefined'), false) GROUP BY "cast")
SELECT CAST(row_number() OVER (ORDER BY n_genres DESC, array_to_string("cast", '|') ASC NULLS FIRST) AS INTEGER)
       AS rank, * FROM sets
ORDER BY rank LIMIT 5
"""
MOST_GENRES_SQL = REPAIRED_CTE + """
, sets AS (
  SELECT title, year, CAST(count(DISTINCT genres) AS INTEGER) AS n_genres, list_sort(list(DISTINCT genres)) AS genres
  FROM genre_rows GROUP BY title, year)
SELECT CAST(row_number() OVER (ORDER BY n_genres DESC, title ASC NULLS FIRST, year ASC NULLS FIRST) AS INTEGER)
       AS rank, * FROM sets
ORDER BY rank LIMIT 5
"""
TOP_YEARS_FOR_GENRE_SQL = REPAIRED_CTE + """
SELECT CAST(row_number() OVER (ORDER BY films DESC, year ASC NULLS FIRST) AS INTEGER) AS rank, * FROM (
  SELECT year, count(*) AS films FROM genre_rows WHERE genres = 'Drama' GROUP BY year)
ORDER BY rank LIMIT 5
"""
TOP_ACTORS_FOR_GENRE_SQL = REPAIRED_CTE + """
SELECT CAST(row_number() OVER (ORDER BY films DESC, actor ASC NULLS FIRST) AS INTEGER) AS rank, * FROM (
  SELECT actor, count(*) AS films FROM (SELECT unnest("cast") AS actor FROM genre_rows WHERE genres = 'Action')
  GROUP BY actor)
ORDER BY rank LIMIT 5
"""
TOP_CASTS_FOR_GENRE_SQL = REPAIRED_CTE + """
SELECT CAST(row_number() OVER (ORDER BY films DESC, array_to_string("cast", '|') ASC NULLS FIRST) AS INTEGER)
       AS rank, * FROM (
  SELECT "cast", count(*) AS films FROM genre_rows WHERE genres = 'Action' GROUP BY "cast")
ORDER BY rank LIMIT 5
"""
MOVIE_DOCS_REPAIR_SQL = REPAIRED_CTE + "SELECT * FROM repaired"
DOCS_UNWIND_CAST_SQL = REPAIRED_CTE + "SELECT * FROM actors"
DOCS_UNWIND_GENRES_SQL = REPAIRED_CTE + "SELECT * FROM genre_rows"
