"""The movie table: cleaning, deduplication and the director/actor statistics.

Raw rows carry ``line_no`` (file order).  ``clean_movies`` keeps ten main
columns, strips the site's markers, gives each column one type and keeps the
first line per (title, year).  The first line is found with ``min`` over a
struct led by ``line_no``: an aggregate with a map-side partial step, so a
title repeated on millions of lines is reduced before the shuffle instead of
being sorted in one task as a ranking window would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions.text import clean_text, cut_at, NO_BREAK_SPACE, parse_decimal, parse_integer
from marquee.operators.admission import rank_in_group

# The ten main columns of the movie table, in the clean table's order.
MAIN_COLUMNS = ["movie_title", "title_year", "director_name", "actor_1_name", "language",
                "country", "color", "budget", "imdb_score", "movie_imdb_link"]

# Text kept for missing values in the marked export of the raw table.
MISSING_TEXT = "Desc"
# Key of an unknown director inside the nested collaboration map.
UNKNOWN_KEY = "-1"


def clean_columns(raw: DataFrame, columns: list[str] = MAIN_COLUMNS) -> DataFrame:
    """The given columns, cleaned and typed, plus ``line_no``; no deduplication."""
    typed = {"title_year": lambda text: parse_integer(text, "int"), "budget": parse_integer, "imdb_score": parse_decimal}
    return raw.select(*[typed.get(c, lambda text: text)(clean_text(F.col(c))).alias(c) for c in columns], "line_no")


def first_per_key(df: DataFrame, keys: list[str], order: str) -> DataFrame:
    """The row with the smallest ``order`` for each key (null is a key value)."""
    rest = [c for c in df.columns if c not in keys and c != order]
    first = F.min(F.struct(F.col(order), *[F.col(c) for c in rest])).alias("_first")
    return df.groupBy(*keys).agg(first).select(*keys, *[F.col(f"_first.{c}").alias(c) for c in [order, *rest]])


def clean_movies(raw: DataFrame, columns: list[str] = MAIN_COLUMNS) -> DataFrame:
    """One clean row per (movie_title, title_year): the earliest line wins.

    Only ``columns`` and the key are read, so a job that names the few it
    needs scans and shuffles no others.
    """
    key = ["movie_title", "title_year"]
    kept = first_per_key(clean_columns(raw, list(dict.fromkeys([*key, *columns]))), key, "line_no")
    return kept.select(*columns, "line_no")


def fill_missing(raw: DataFrame, marker: str = MISSING_TEXT) -> DataFrame:
    """line_no and the ten main columns as text, every null replaced by ``marker``."""
    return raw.select("line_no", *[F.coalesce(F.col(c).cast("string"), F.lit(marker)).alias(c)
                                   for c in MAIN_COLUMNS])


def tied_for_most(counts: DataFrame, value: str) -> DataFrame:
    """Rows of ``counts`` whose ``value`` equals the greatest one.

    The greatest value is a one-row aggregate, so broadcasting it is safe at
    any input size.
    """
    top = counts.agg(F.max(value).alias("_top"))
    return counts.join(F.broadcast(top), F.col(value) == F.col("_top")).drop("_top")


def top_directors(movies: DataFrame, count_name: str = "movies") -> DataFrame:
    """All directors tied for the most rows of ``movies``, unknown director left out."""
    counts = (movies.filter(F.col("director_name").isNotNull())
              .groupBy("director_name").agg(F.count(F.lit(1)).alias(count_name)))
    return tied_for_most(counts, count_name)


def movies_by_director(movies: DataFrame, director: str, columns=("movie_title", "title_year")) -> DataFrame:
    """The given columns of every row whose director_name equals ``director`` exactly."""
    return movies.filter(F.col("director_name") == F.lit(director)).select(*columns)


def search_titles(raw: DataFrame, text: str) -> DataFrame:
    """Raw lines whose title contains ``text``, with clean title and rounded review count."""
    reviews = parse_decimal(F.col("num_critic_for_reviews"))
    return (raw.filter(F.col("movie_title").contains(text))
            .select("line_no", cut_at(F.col("movie_title"), NO_BREAK_SPACE).alias("title"),
                    F.bround(reviews, 0).cast("bigint").alias("critic_reviews")))


def distinct_values(raw: DataFrame, column: str) -> DataFrame:
    """Distinct raw values of one column, null included."""
    return raw.select(column).distinct()


def row_counts(raw: DataFrame) -> DataFrame:
    """raw_rows and clean_movies (distinct cleaned title and year) in one pass."""
    key = F.struct(clean_text(F.col("movie_title")).alias("t"),
                   parse_integer(clean_text(F.col("title_year")), "int").alias("y"))
    return raw.agg(F.count(F.lit(1)).alias("raw_rows"), F.count_distinct(key).alias("clean_movies"))


def movie_urls(movies: DataFrame) -> DataFrame:
    """(position, movie_imdb_link): links numbered 1, 2, ... in line order.

    Numbering is distributed: lines are cut into blocks, each block numbered
    on its own and shifted by the count of the blocks before it.
    """
    numbered = rank_in_group(movies.select("line_no", "movie_imdb_link").withColumn("_all", F.lit(0)),
                             "_all", "line_no")
    return numbered.select(F.col("rank").alias("position"), "movie_imdb_link")


def first_urls(movies: DataFrame, n: int) -> DataFrame:
    """The first ``n`` clean links in line order (1 for the first, 10 for the first ten)."""
    return movie_urls(movies).filter(F.col("position") <= n)


def preview(movies: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` earliest clean movies (a top-n, not a full sort)."""
    return movies.orderBy("line_no").limit(n).select("line_no", *MAIN_COLUMNS)


def movies_per_year(spark: SparkSession, movies: DataFrame, lo: int, hi: int) -> DataFrame:
    """Clean movies in each year lo..hi, zero for years without any."""
    counts = (movies.filter(F.col("title_year").between(lo, hi))
              .groupBy("title_year").agg(F.count(F.lit(1)).alias("movies")))
    years = spark.range(lo, hi + 1).select(F.col("id").cast("int").alias("year"))
    return (years.join(counts, years.year == counts.title_year, "left")
            .select("year", F.coalesce("movies", F.lit(0)).alias("movies")))


def collaborations(movies: DataFrame) -> DataFrame:
    """(actor, director, movies) for every lead-actor/director pair, nulls as values."""
    return (movies.groupBy(F.col("actor_1_name").alias("actor"), F.col("director_name").alias("director"))
            .agg(F.count(F.lit(1)).alias("movies")))


def frequent_collaborators(movies: DataFrame, min_movies: int = 4, actor: str | None = None) -> DataFrame:
    """Pairs with at least ``min_movies`` clean movies, for one actor or all."""
    pairs = collaborations(movies)
    if actor is not None:
        pairs = pairs.filter(F.col("actor") == F.lit(actor))
    return pairs.filter(F.col("movies") >= min_movies)


def collaborations_nested(movies: DataFrame) -> DataFrame:
    """One row per lead actor with a map director -> movies; unknown director under '-1'.

    Pairs are counted first, so each actor's map is built from one row per
    distinct director, never from its movie rows.
    """
    pairs = (movies.groupBy(F.col("actor_1_name").alias("actor"),
                            F.coalesce(F.col("director_name"), F.lit(UNKNOWN_KEY)).alias("director"))
             .agg(F.count(F.lit(1)).alias("movies")))
    return pairs.groupBy("actor").agg(
        F.map_from_entries(F.collect_list(F.struct("director", "movies"))).alias("directors"))


def budget_totals(extract: DataFrame, missing: str = "-1") -> DataFrame:
    """Total budget per (language, country) over extract rows with all three known.

    The extract holds text, with ``missing`` for unknown values; a budget that
    is not an integer does not count.
    """
    budget = parse_integer(F.col("budget"), "bigint")
    known = (F.col("language") != missing) & (F.col("country") != missing) & (F.col("budget") != missing)
    return (extract.filter(known & budget.isNotNull())
            .groupBy("language", "country").agg(F.sum(budget).alias("total_budget")))


def inferred_types(raw: DataFrame, columns: list[str]) -> DataFrame:
    """(position, column_name, inferred_type) as a typed CSV read would infer them.

    bigint when no value is null and all are integers; double when every
    non-null value is a decimal number (or all are null); else string.  All
    columns are judged in a single aggregation pass.
    """
    from marquee.functions.text import DECIMAL_PATTERN, INTEGER_PATTERN
    aggs = []
    for c in columns:
        col = F.col(c)
        aggs += [F.count_if(col.isNull()).alias(f"{c}__nulls"),
                 F.count_if(col.isNotNull() & ~col.rlike(INTEGER_PATTERN)).alias(f"{c}__not_int"),
                 F.count_if(col.isNotNull() & ~col.rlike(DECIMAL_PATTERN)).alias(f"{c}__not_dec")]
    stats = raw.agg(*aggs)
    rows = [F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"),
                     F.when((F.col(f"{c}__nulls") == 0) & (F.col(f"{c}__not_int") == 0), F.lit("bigint"))
                     .when(F.col(f"{c}__not_dec") == 0, F.lit("double"))
                     .otherwise(F.lit("string")).alias("inferred_type"))
            for i, c in enumerate(columns)]
    return stats.select(F.inline(F.array(*rows)))
