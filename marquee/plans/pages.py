"""Film-page jobs: the extracted page fields and the cast lists of listed films."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import movies as mv
from marquee.operators import pages as pg
from marquee.session import new_run_dir
from marquee.sources.tables import read_table


def film_page_fields(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse every stored page once for its four fields; write and return the table."""
    out_dir = out_dir or new_run_dir(spark, "film_page_fields")
    pg.page_fields(read_table(spark, tables_dir, "film_pages")).write.mode("errorifexists").parquet(
        f"{out_dir}/fields")
    return spark.read.parquet(f"{out_dir}/fields")


def movie_page_facts(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Complete the clean movies with the facts of their latest stored page; write and return the table."""
    out_dir = out_dir or new_run_dir(spark, "movie_page_facts")
    films = mv.clean_movies(read_table(spark, tables_dir, "movie_rows"), ["movie_title", "title_year", "movie_imdb_link", "budget"])
    pg.with_page_facts(films, read_table(spark, tables_dir, "film_pages")).write.mode("errorifexists").parquet(f"{out_dir}/movies")
    return spark.read.parquet(f"{out_dir}/movies")


def gather_cast(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Cast names of the clean movies' links; also written as text, one name per line."""
    out_dir = out_dir or new_run_dir(spark, "gather_cast")
    urls = mv.clean_movies(read_table(spark, tables_dir, "movie_rows"), ["movie_imdb_link"]).select(
        F.col("movie_imdb_link").alias("url"))
    # Pages are parsed where they are read; only names are joined to the links.
    names = pg.gather_cast(urls, pg.page_fields(read_table(spark, tables_dir, "film_pages")))
    names.write.mode("errorifexists").parquet(f"{out_dir}/cast")
    written = spark.read.parquet(f"{out_dir}/cast")
    written.orderBy("url", "page_id", "position").select("name").write.mode("errorifexists").text(
        f"{out_dir}/cast_text")
    return written


# Page fields in SQL, by regular expressions over the page text with scripts
# removed first; only the entities the pages use are decoded.
_UNESCAPE = ("replace(replace(replace(replace(replace({x}, '&lt;', '<'), '&gt;', '>'), '&quot;', '\"'), "
             "'&#39;', ''''), '&amp;', '&')")

FILM_PAGE_FIELDS_SQL = """
WITH p AS (
  SELECT page_id, url, regexp_replace(html, '(?s)<script.*?</script>', '', 'g') AS body FROM film_pages),
labelled AS (
  SELECT *, CASE WHEN strpos(body, '>Budget<') > 0 THEN strpos(body, '>Budget<')
                 WHEN strpos(body, '>Presupuesto<') > 0 THEN strpos(body, '>Presupuesto<') END AS label_at
  FROM p),
f AS (
  SELECT page_id, url,
    CASE WHEN regexp_matches(body, '(?s)<title>.*?</title>')
         THEN regexp_extract(body, '(?s)<title>(.*?)</title>', 1) END AS t,
    CASE WHEN regexp_matches(body, '<meta name="description" content="[^"]*"')
         THEN regexp_extract(body, '<meta name="description" content="([^"]*)"', 1) END AS d,
    regexp_extract_all(body, '(?s)<a [^>]*class="(?:[^"]*\\s)?cast-name(?:\\s[^"]*)?"[^>]*>(.*?)</a>', 1) AS c,
    CASE WHEN label_at IS NOT NULL THEN regexp_extract(substr(body, label_at),
         '(?s)<span [^>]*class="(?:[^"]*\\s)?detail-value(?:\\s[^"]*)?"[^>]*>(.*?)</span>', 1) END AS b
  FROM labelled)
SELECT page_id, url, """ + _UNESCAPE.format(x="t") + """ AS title, """ + _UNESCAPE.format(x="d") + """ AS description,
  list_transform(c, lambda x: regexp_replace(""" + _UNESCAPE.format(x="regexp_replace(x, '<[^>]*>', '', 'g')") + """,
                                             '^\\s+|\\s+$', '', 'g')) AS "cast",
  CASE WHEN regexp_full_match(split_part(regexp_replace(b, '<[^>]*>', '', 'g'), ' ', 1), '\\$[0-9,]*[0-9][0-9,]*')
       THEN CAST(replace(substr(split_part(regexp_replace(b, '<[^>]*>', '', 'g'), ' ', 1), 2), ',', '') AS BIGINT)
  END AS budget
FROM f
"""

GATHER_CAST_SQL = """
WITH fields AS (""" + FILM_PAGE_FIELDS_SQL + """),
links AS (SELECT DISTINCT split_part(split_part(movie_imdb_link, '?ref_', 1), chr(160), 1) AS url FROM movie_rows)
SELECT f.url, f.page_id, CAST(i - 1 AS INTEGER) AS position, f."cast"[i] AS name
FROM fields f, range(1, len(f."cast") + 1) AS r(i)
WHERE f.url IN (SELECT url FROM links)
"""
