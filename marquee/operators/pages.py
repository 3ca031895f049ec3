"""Fields of stored film pages: each page is parsed once, on the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.functions.html import parse_pages


def page_fields(pages: DataFrame, *others: str) -> DataFrame:
    """(page_id, url, title, description, cast, budget) for every page, and other columns of its row."""
    parsed = pages.select("page_id", "url", *others, parse_pages(F.col("html")).alias("f"))
    return parsed.select("page_id", "url", *others, "f.title", "f.description", "f.cast",
                         F.col("f.budget").cast("bigint").alias("budget"))


def with_page_facts(movies: DataFrame, pages: DataFrame) -> DataFrame:
    """Every clean movie with the facts of its link's latest page; the page fills in a missing budget.

    Pages are parsed where they are read, so only their few fields are
    shuffled to find the latest page of a link.
    """
    age = F.struct("fetched_at", "page_id")
    facts = F.struct("page_id", "description", "cast", F.col("budget").alias("page_budget"))
    latest = (page_fields(pages, "fetched_at").groupBy("url").agg(F.max_by(facts, age).alias("_page"))
              .select("url", "_page.*"))
    source = F.when(F.col("own_budget").isNotNull(), "csv").when(F.col("page_budget").isNotNull(), "page")
    return (movies.select("movie_title", "title_year", F.col("movie_imdb_link").alias("url"), F.col("budget").alias("own_budget"))
            .join(latest, "url", "left")
            .select("movie_title", "title_year", "url", "page_id", "description", "cast",
                    F.coalesce("own_budget", "page_budget").alias("budget"), source.alias("budget_source")))


def gather_cast(urls: DataFrame, fields: DataFrame) -> DataFrame:
    """(url, page_id, position, name): every cast name of the pages of the listed URLs.

    A URL fetched twice gives both pages; a URL without a page gives nothing.
    """
    listed = urls.select("url").distinct()
    return (fields.join(listed, "url", "left_semi")
            .select("url", "page_id", F.posexplode("cast").alias("position", "name")))
