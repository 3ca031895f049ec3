"""Film documents: batch edits, array repair, unnesting, counts and top-k rankings.

A document is ``{_id, title, year, cast: array<string>, genres: array<string>}``.
Edits return a new DataFrame; the caller writes it to a new place.
Rankings are ``orderBy(...).limit(k)``, which Spark runs as a per-partition
top-k followed by a merge of k rows per partition, never a full sort; the
``rank`` column is then numbered over those k rows only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The stray cast element left by a bad split of "A and B", and the marker an
# empty array is given.
STRAY = "and"
UNDEFINED = "Undefined"


def find_by_title(docs: DataFrame, title: str | Column) -> DataFrame:
    """Whole documents whose title equals ``title`` exactly."""
    return docs.filter(F.col("title") == (title if isinstance(title, Column) else F.lit(title)))


def title_of_first(docs: DataFrame) -> DataFrame:
    """One row: the title of the document with the smallest _id."""
    return docs.agg(F.min_by("title", "_id").alias("title"))


def find_by_first_title(docs: DataFrame) -> DataFrame:
    """Documents titled like the document with the smallest _id (a one-row broadcast)."""
    first = F.broadcast(title_of_first(docs).withColumnRenamed("title", "_wanted"))
    return docs.join(first, F.col("title") == F.col("_wanted"), "left_semi")


def append(docs: DataFrame, new: DataFrame) -> DataFrame:
    """The collection plus a batch of new documents; missing fields become null."""
    return docs.unionByName(new, allowMissingColumns=True).select(*docs.columns)


def delete_first(docs: DataFrame, condition: Column) -> DataFrame:
    """All documents but the matching one with the smallest _id (all if none match)."""
    first = docs.filter(condition).agg(F.min("_id").alias("_id"))
    return docs.join(F.broadcast(first), "_id", "left_anti")


def remove_element(col: Column, value: str = STRAY) -> Column:
    """The array without any element equal to ``value``; order and repeats kept."""
    return F.array_remove(col, value)


def default_empty(col: Column, marker: str = UNDEFINED) -> Column:
    """``[marker]`` for an empty array; null stays null."""
    return F.when(F.size(col) == 0, F.array(F.lit(marker))).otherwise(col)


def repair(docs: DataFrame) -> DataFrame:
    """Remove every stray 'and' from casts, then mark empty casts and genres Undefined."""
    return docs.select("_id", "title", "year",
                       default_empty(remove_element(F.col("cast"))).alias("cast"),
                       default_empty(F.col("genres")).alias("genres"))


def unwind(docs: DataFrame, column: str) -> DataFrame:
    """One row per element of ``column``, with id parent _id + ':' + 0-based position.

    The id depends only on the parent and the position, so it is the same on
    every run and every task retry.  Null or empty arrays give no rows.
    """
    others = [c for c in docs.columns if c not in ("_id", column)]
    exploded = docs.select("_id", *others, F.posexplode(column).alias("_pos", "_value"))
    return exploded.select(F.concat_ws(":", "_id", F.col("_pos").cast("string")).alias("_id"),
                           *[F.col("_value").alias(column) if c == column else F.col(c) for c in docs.columns
                             if c != "_id"])


def count_containing(docs: DataFrame, column: str = "cast", value: str = STRAY) -> DataFrame:
    return docs.agg(F.count_if(F.array_contains(column, value)).alias("documents"))


def count_empty(docs: DataFrame) -> DataFrame:
    """Empty casts (once stray elements are gone) and empty genre lists."""
    return docs.agg(F.count_if(F.size(remove_element(F.col("cast"))) == 0).alias("empty_cast"),
                    F.count_if(F.size("genres") == 0).alias("empty_genres"))


def latest_year(docs: DataFrame) -> DataFrame:
    return docs.agg(F.max("year").alias("year"))


def count_recent(docs: DataFrame, as_of_year: int, years: int = 20) -> DataFrame:
    return docs.agg(F.count_if(F.col("year") >= as_of_year - years).alias("documents"))


def count_in_years(docs: DataFrame, lo: int, hi: int) -> DataFrame:
    return docs.agg(F.count_if(F.col("year").between(lo, hi)).alias("documents"))


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows in ``order`` with a leading ``rank`` 1..k."""
    top = df.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), *df.columns)


def year_by_count(docs: DataFrame, busiest: bool = True, with_ties: bool = False) -> DataFrame:
    """The year (null is a group) with the most or fewest documents.

    Ties go to the smallest year (null below every year); ``with_ties`` returns
    every year tied at the top instead.
    """
    counts = docs.groupBy("year").agg(F.count(F.lit(1)).alias("documents"))
    if with_ties:
        best = counts.agg((F.max if busiest else F.min)("documents").alias("_best"))
        return counts.join(F.broadcast(best), F.col("documents") == F.col("_best")).drop("_best")
    n = F.col("documents").desc() if busiest else F.col("documents").asc()
    return counts.orderBy(n, F.col("year").asc_nulls_first()).limit(1)


def count_multi_genre(genre_rows: DataFrame, more_than: int = 3) -> DataFrame:
    """Number of (title, year) groups with more than ``more_than`` distinct genres."""
    per_group = genre_rows.groupBy("title", "year").agg(F.count_distinct("genres").alias("_n"))
    return per_group.agg(F.count_if(F.col("_n") > more_than).alias("groups"))


def top_actors(actor_rows: DataFrame, k: int = 5) -> DataFrame:
    counts = (actor_rows.filter(~F.col("cast").eqNullSafe(F.lit(UNDEFINED)))
              .groupBy(F.col("cast").alias("actor")).agg(F.count(F.lit(1)).alias("credits")))
    return top_k(counts, k, F.col("credits").desc(), F.col("actor").asc_nulls_first())


def largest_casts(actor_rows: DataFrame, k: int = 5) -> DataFrame:
    counts = actor_rows.groupBy("title", "year").agg(F.count(F.lit(1)).alias("entries"))
    return top_k(counts, k, F.col("entries").desc(), F.col("title").asc_nulls_first(),
                 F.col("year").asc_nulls_first())


def longest_careers(actor_rows: DataFrame, k: int = 5) -> DataFrame:
    spans = (actor_rows.filter(~F.col("cast").eqNullSafe(F.lit(UNDEFINED)))
             .groupBy(F.col("cast").alias("actor"))
             .agg(F.min("year").alias("first_year"), F.max("year").alias("last_year"))
             .withColumn("years", F.col("last_year") - F.col("first_year")))
    return top_k(spans, k, F.col("years").desc_nulls_last(), F.col("actor").asc_nulls_first())


def top_year_genres(genre_rows: DataFrame, k: int = 5) -> DataFrame:
    counts = (genre_rows.groupBy("year", F.col("genres").alias("genre"))
              .agg(F.count(F.lit(1)).alias("films")))
    return top_k(counts, k, F.col("films").desc(), F.col("year").asc_nulls_first(),
                 F.col("genre").asc_nulls_first())


def _genre_sets(pairs: DataFrame, keys: list[str]) -> DataFrame:
    """Sorted distinct genre set and its size per key; pairs are made distinct first,
    so no group ever holds more rows than it has distinct genres."""
    distinct = pairs.select(*keys, "genre").distinct()
    return distinct.groupBy(*keys).agg(F.array_sort(F.collect_list("genre")).alias("genres")).select(
        *keys, F.size("genres").alias("n_genres"), "genres")


def most_versatile_actors(genre_rows: DataFrame, k: int = 5) -> DataFrame:
    pairs = (genre_rows.select(F.explode("cast").alias("actor"), F.col("genres").alias("genre"))
             .filter(~F.col("actor").eqNullSafe(F.lit(UNDEFINED))))
    sets = _genre_sets(pairs, ["actor"])
    return top_k(sets, k, F.col("n_genres").desc(), F.col("actor").asc_nulls_first())


def most_versatile_casts(genre_rows: DataFrame, k: int = 5) -> DataFrame:
    """Versatility per whole cast list (order and repeats matter), not per actor."""
    pairs = (genre_rows.filter(~F.coalesce(F.array_contains("cast", UNDEFINED), F.lit(False)))
             .select("cast", F.col("genres").alias("genre")))
    sets = _genre_sets(pairs, ["cast"])
    return top_k(sets, k, F.col("n_genres").desc(), F.array_join("cast", "|").asc_nulls_first())


def most_genres(genre_rows: DataFrame, k: int = 5) -> DataFrame:
    sets = _genre_sets(genre_rows.select("title", "year", F.col("genres").alias("genre")), ["title", "year"])
    return top_k(sets, k, F.col("n_genres").desc(), F.col("title").asc_nulls_first(),
                 F.col("year").asc_nulls_first())


def top_years_for_genre(genre_rows: DataFrame, genre: str, k: int = 5) -> DataFrame:
    counts = (genre_rows.filter(F.col("genres") == F.lit(genre))
              .groupBy("year").agg(F.count(F.lit(1)).alias("films")))
    return top_k(counts, k, F.col("films").desc(), F.col("year").asc_nulls_first())


def top_actors_for_genre(genre_rows: DataFrame, genre: str, k: int = 5) -> DataFrame:
    counts = (genre_rows.filter(F.col("genres") == F.lit(genre))
              .select(F.explode("cast").alias("actor"))
              .groupBy("actor").agg(F.count(F.lit(1)).alias("films")))
    return top_k(counts, k, F.col("films").desc(), F.col("actor").asc_nulls_first())


def top_casts_for_genre(genre_rows: DataFrame, genre: str, k: int = 5) -> DataFrame:
    """Films of one genre per whole cast list (order and repeats matter), not per actor."""
    counts = (genre_rows.filter(F.col("genres") == F.lit(genre))
              .groupBy("cast").agg(F.count(F.lit(1)).alias("films")))
    return top_k(counts, k, F.col("films").desc(), F.array_join("cast", "|").asc_nulls_first())


def merge_copies(docs: DataFrame) -> DataFrame:
    """One document per (title, year), with every distinct name and genre of its copies.

    Entries keep the order in which they first appear when the copies are
    read by ascending _id.  Each entry is reduced to its first appearance
    before a film's arrays are built, so a film stored very many times makes
    no larger row than its result.  Null entries, the marker and the stray
    element of casts are left out; an array that is null in every copy stays null.
    """
    def entries(field: str, *left_out: str) -> Column:
        kept = F.filter(F.transform(field, lambda name, at: F.struct(F.lit(field).alias("field"), name.alias("name"), at.alias("at"))),
                        lambda e: e["name"].isNotNull() & ~e["name"].isin(*left_out))
        mark = F.struct(F.lit(f"has {field}").alias("field"), F.lit(None).cast("string").alias("name"), F.lit(0).alias("at"))
        return F.when(F.col(field).isNotNull(), F.array_append(kept, mark)).otherwise(F.slice(F.array(mark), 1, 0))

    copy = F.struct(F.lit("copy").alias("field"), F.lit(None).cast("string").alias("name"), F.lit(0).alias("at"))
    first = (docs.select("title", "year", "_id", F.explode(F.concat(
                 F.array(copy), entries("cast", UNDEFINED, STRAY), entries("genres", UNDEFINED))).alias("e"))
             .groupBy("title", "year", "e.field", "e.name")
             .agg(F.min(F.struct("_id", "e.at")).alias("first"), F.count(F.lit(1)).alias("n")))

    def merged(field: str) -> Column:
        found = F.array_sort(F.collect_list(F.when(F.col("field") == field, F.struct("first", "name"))))
        return F.when(F.bool_or(F.col("field") == f"has {field}"), default_empty(F.transform(found, lambda e: e["name"]))).alias(field)

    is_copy = F.col("field") == "copy"
    return (first.groupBy("title", "year")
            .agg(F.min(F.when(is_copy, F.col("first._id"))).alias("_id"), F.sum(F.when(is_copy, F.col("n"))).alias("copies"),
                 merged("cast"), merged("genres"))
            .select("_id", "title", "year", "copies", "cast", "genres"))


def add_movies(docs: DataFrame, movies: DataFrame) -> DataFrame:
    """The collection plus a document for every clean movie whose title and year it doesn't hold yet.

    ``movies`` needs the title, year, three actors, genres and line_no.  A
    null year equals a null year; missing actors and genres make empty arrays.
    """
    held = docs.select(F.col("title").alias("_title"), F.col("year").alias("_year")).distinct()
    same = F.col("movie_title").eqNullSafe(F.col("_title")) & F.col("title_year").eqNullSafe(F.col("_year"))
    genres = F.filter(F.split(F.coalesce("genres", F.lit("")), r"\|"), lambda part: part != "")
    new = movies.join(held, same, "left_anti").select(
        F.concat(F.lit("csv:"), "line_no").alias("_id"), F.col("movie_title").alias("title"),
        F.col("title_year").alias("year"),
        F.array_compact(F.array("actor_1_name", "actor_2_name", "actor_3_name")).alias("cast"), genres.alias("genres"))
    return append(docs, new)
