"""Movie-table jobs: the clean load, the extract and budget totals, statistics.

Every job reads ``movie_rows`` (the CSV as read, one row per data line with
its ``line_no``) with its declared schema.  SQL constants beside the jobs
state the same results over a table named ``movie_rows``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import movies as mv
from marquee.operators.title_links import link_titles
from marquee.session import new_run_dir, run_together
from marquee.sources import csv
from marquee.sources import extract as ex
from marquee.sources.collections import materialize
from marquee.sources.tables import MOVIE_CSV_COLUMNS, read_table

DIRECTOR = "Sanel Gorbel"
TITLE_TEXT = "Harbor"
YEARS = (2000, 2015)
MIN_COLLABORATIONS = 4
PAIR = ("actor_1_name", "director_name")


def _raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movie_rows")


def _clean(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return mv.clean_movies(_raw(spark, tables_dir), list(columns) or mv.MAIN_COLUMNS)


def movies_clean_load(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean movie table (one row per title and year) and return it."""
    out_dir = out_dir or new_run_dir(spark, "movies_clean_load")
    _clean(spark, tables_dir).write.mode("errorifexists").parquet(f"{out_dir}/movies")
    return spark.read.parquet(f"{out_dir}/movies")


def import_movie_csv(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """Load the movie CSV from the files in ``path``: every line as text, numbered from 1 in file order.

    Writes ``raw``, the lines as they are, and ``typed``, the same files with
    one inferred type per column; returns the stored lines.
    """
    out_dir = out_dir or new_run_dir(spark, "movie_csv_import")
    lines = csv.read_raw(spark, path, MOVIE_CSV_COLUMNS, multi_line=True)
    raw, _ = run_together(
        lambda: materialize(lines.select((F.col("line_no") - 1).alias("position"), *MOVIE_CSV_COLUMNS), f"{out_dir}/raw"),
        lambda: materialize(csv.read_inferred(spark, path, multi_line=True), f"{out_dir}/typed"))
    return raw


def film_title_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The film document of each clean movie, found even if the titles are spelled slightly differently."""
    return link_titles(_clean(spark, tables_dir), read_table(spark, tables_dir, "movie_docs"))


def movie_extract(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the five-field pipe-separated extract of the clean movies; read it back."""
    out_dir = out_dir or new_run_dir(spark, "movie_extract")
    ex.write_extract(_clean(spark, tables_dir), f"{out_dir}/extract")
    return ex.read_extract(spark, f"{out_dir}/extract")


def budget_by_language_country(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Budget totals per language and country, from the written extract.

    Writes the extract, reads it back, and writes one line per group:
    ``["language","country"]``, a tab, the total.
    """
    out_dir = out_dir or new_run_dir(spark, "budget_by_language_country")
    ex.write_extract(_clean(spark, tables_dir), f"{out_dir}/extract")
    totals = mv.budget_totals(ex.read_extract(spark, f"{out_dir}/extract"), ex.MISSING)
    totals.write.mode("errorifexists").parquet(f"{out_dir}/totals")
    written = spark.read.parquet(f"{out_dir}/totals")
    ex.write_keyed_totals(written, ["language", "country"], "total_budget", f"{out_dir}/totals_text")
    return written


def infer_movie_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The type a typed CSV read would infer for each raw column."""
    return mv.inferred_types(_raw(spark, tables_dir), MOVIE_CSV_COLUMNS)


def fill_missing_markers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten main raw columns as text with every missing value marked."""
    return mv.fill_missing(_raw(spark, tables_dir))


def top_directors_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directors tied for the most raw lines (no cleaning or deduplication)."""
    return mv.top_directors(_raw(spark, tables_dir), "lines")


def director_titles_raw(spark: SparkSession, tables_dir: str, director: str = DIRECTOR) -> DataFrame:
    """Raw titles of every line by one director."""
    return mv.movies_by_director(_raw(spark, tables_dir), director, ("line_no", "movie_title"))


def movie_row_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw lines and clean movies, in one pass."""
    return mv.row_counts(_raw(spark, tables_dir))


def distinct_colors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct raw color values, the missing one included."""
    return mv.distinct_values(_raw(spark, tables_dir), "color")


def search_titles(spark: SparkSession, tables_dir: str, text: str = TITLE_TEXT) -> DataFrame:
    """Raw lines whose title contains ``text``, with clean title and rounded review count."""
    return mv.search_titles(_raw(spark, tables_dir), text)


def movies_by_director(spark: SparkSession, tables_dir: str, director: str = DIRECTOR) -> DataFrame:
    """Title and year of every clean movie by one director."""
    return mv.movies_by_director(_clean(spark, tables_dir, "movie_title", "title_year", "director_name"), director)


def movie_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean links numbered in file order."""
    return mv.movie_urls(_clean(spark, tables_dir, "movie_imdb_link"))


def movie_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` clean movies in file order."""
    return mv.preview(_clean(spark, tables_dir), n)


def top_directors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Directors tied for the most clean movies."""
    return mv.top_directors(_clean(spark, tables_dir, "director_name"), "movies")


def movies_per_year(spark: SparkSession, tables_dir: str, lo: int = YEARS[0], hi: int = YEARS[1]) -> DataFrame:
    """Clean movies in every year of a range, zero-filled."""
    return mv.movies_per_year(spark, _clean(spark, tables_dir, "title_year"), lo, hi)


def actor_director_collaborations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean movies per lead actor and director pair."""
    return mv.collaborations(_clean(spark, tables_dir, *PAIR))


def frequent_collaborators(spark: SparkSession, tables_dir: str, min_movies: int = MIN_COLLABORATIONS) -> DataFrame:
    """Pairs with at least ``min_movies`` clean movies together."""
    return mv.frequent_collaborators(_clean(spark, tables_dir, *PAIR), min_movies)


def actor_director_collaborations_nested(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per lead actor, a map from director to clean movies together."""
    return mv.collaborations_nested(_clean(spark, tables_dir, *PAIR))


# The clean movie table in SQL: cleaned text, strict number parsing, and the
# earliest line per (title, year).
CLEAN_MOVIES_CTE = r"""
WITH cut AS (
  SELECT line_no,
    split_part(split_part(movie_title, '?ref_', 1), chr(160), 1) AS movie_title,
    split_part(split_part(title_year, '?ref_', 1), chr(160), 1) AS title_year,
    split_part(split_part(director_name, '?ref_', 1), chr(160), 1) AS director_name,
    split_part(split_part(actor_1_name, '?ref_', 1), chr(160), 1) AS actor_1_name,
    split_part(split_part(language, '?ref_', 1), chr(160), 1) AS language,
    split_part(split_part(country, '?ref_', 1), chr(160), 1) AS country,
    split_part(split_part(color, '?ref_', 1), chr(160), 1) AS color,
    split_part(split_part(budget, '?ref_', 1), chr(160), 1) AS budget,
    split_part(split_part(imdb_score, '?ref_', 1), chr(160), 1) AS imdb_score,
    split_part(split_part(movie_imdb_link, '?ref_', 1), chr(160), 1) AS movie_imdb_link
  FROM movie_rows),
typed AS (
  SELECT movie_title,
    CASE WHEN regexp_full_match(title_year, '[+-]?[0-9]+') THEN TRY_CAST(title_year AS INTEGER) END AS title_year,
    director_name, actor_1_name, language, country, color,
    CASE WHEN regexp_full_match(budget, '[+-]?[0-9]+') THEN TRY_CAST(budget AS BIGINT) END AS budget,
    CASE WHEN regexp_full_match(imdb_score, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(imdb_score AS DOUBLE) END AS imdb_score,
    movie_imdb_link, line_no
  FROM cut),
clean AS (
  SELECT * FROM typed
  QUALIFY row_number() OVER (PARTITION BY movie_title, title_year ORDER BY line_no) = 1)
"""

MOVIES_CLEAN_LOAD_SQL = CLEAN_MOVIES_CTE + "SELECT * FROM clean"

MOVIE_EXTRACT_SQL = CLEAN_MOVIES_CTE + """
SELECT movie_title AS title, coalesce(language, '-1') AS language, coalesce(CAST(title_year AS VARCHAR), '-1') AS year,
       coalesce(country, '-1') AS country, coalesce(CAST(budget AS VARCHAR), '-1') AS budget
FROM clean
"""

BUDGET_BY_LANGUAGE_COUNTRY_SQL = CLEAN_MOVIES_CTE + """
SELECT language, country, CAST(sum(budget) AS BIGINT) AS total_budget FROM clean
WHERE language IS NOT NULL AND country IS NOT NULL AND budget IS NOT NULL
GROUP BY language, country
"""

FILL_MISSING_MARKERS_SQL = """
SELECT line_no, coalesce(movie_title, 'Desc') AS movie_title, coalesce(title_year, 'Desc') AS title_year,
  coalesce(director_name, 'Desc') AS director_name, coalesce(actor_1_name, 'Desc') AS actor_1_name,
  coalesce(language, 'Desc') AS language, coalesce(country, 'Desc') AS country, coalesce(color, 'Desc') AS color,
  coalesce(budget, 'Desc') AS budget, coalesce(imdb_score, 'Desc') AS imdb_score,
  coalesce(movie_imdb_link, 'Desc') AS movie_imdb_link
FROM movie_rows
"""

TOP_DIRECTORS_RAW_SQL = """
WITH c AS (SELECT director_name, count(*) AS lines FROM movie_rows WHERE director_name IS NOT NULL GROUP BY 1)
SELECT * FROM c WHERE lines = (SELECT max(lines) FROM c)
"""

DIRECTOR_TITLES_RAW_SQL = "SELECT line_no, movie_title FROM movie_rows WHERE director_name = 'Sanel Gorbel'"

MOVIE_ROW_COUNT_SQL = CLEAN_MOVIES_CTE + """
SELECT (SELECT count(*) FROM movie_rows) AS raw_rows, (SELECT count(*) FROM clean) AS clean_movies
"""

DISTINCT_COLORS_SQL = "SELECT DISTINCT color FROM movie_rows"

SEARCH_TITLES_SQL = r"""
SELECT line_no, split_part(movie_title, chr(160), 1) AS title,
  CASE WHEN regexp_full_match(num_critic_for_reviews, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
       THEN CAST(round_even(TRY_CAST(num_critic_for_reviews AS DOUBLE), 0) AS BIGINT) END AS critic_reviews
FROM movie_rows WHERE contains(movie_title, 'Harbor')
"""

MOVIES_BY_DIRECTOR_SQL = CLEAN_MOVIES_CTE + """
SELECT movie_title, title_year FROM clean WHERE director_name = 'Sanel Gorbel'
"""

MOVIE_URLS_SQL = CLEAN_MOVIES_CTE + """
SELECT row_number() OVER (ORDER BY line_no) AS position, movie_imdb_link FROM clean
"""

MOVIE_PREVIEW_SQL = CLEAN_MOVIES_CTE + """
SELECT line_no, movie_title, title_year, director_name, actor_1_name, language, country, color, budget,
       imdb_score, movie_imdb_link
FROM clean ORDER BY line_no LIMIT 5
"""

TOP_DIRECTORS_SQL = CLEAN_MOVIES_CTE + """
, c AS (SELECT director_name, count(*) AS movies FROM clean WHERE director_name IS NOT NULL GROUP BY 1)
SELECT * FROM c WHERE movies = (SELECT max(movies) FROM c)
"""

MOVIES_PER_YEAR_SQL = CLEAN_MOVIES_CTE + """
SELECT CAST(y.year AS INTEGER) AS year, count(c.line_no) AS movies
FROM range(2000, 2016) AS y(year) LEFT JOIN clean c ON c.title_year = y.year
GROUP BY y.year
"""

ACTOR_DIRECTOR_COLLABORATIONS_SQL = CLEAN_MOVIES_CTE + """
SELECT actor_1_name AS actor, director_name AS director, count(*) AS movies FROM clean GROUP BY 1, 2
"""

FREQUENT_COLLABORATORS_SQL = ACTOR_DIRECTOR_COLLABORATIONS_SQL + " HAVING count(*) >= 4"

def _inferred_type_sql(position: int, column: str) -> str:
    return (f"SELECT {position} AS position, '{column}' AS column_name, CASE "
            f"WHEN count(*) FILTER ({column} IS NULL) = 0 AND count(*) FILTER "
            f"(NOT regexp_full_match({column}, '[+-]?[0-9]+')) = 0 THEN 'bigint' "
            f"WHEN count(*) FILTER ({column} IS NOT NULL AND NOT regexp_full_match({column}, "
            r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')) = 0 THEN 'double' "
            f"ELSE 'string' END AS inferred_type FROM movie_rows")


INFER_MOVIE_SCHEMA_SQL = "\nUNION ALL\n".join(
    _inferred_type_sql(i + 1, c) for i, c in enumerate(MOVIE_CSV_COLUMNS))
