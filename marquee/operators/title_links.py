"""Link movies to film documents whose titles are the same but for a few characters."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Shorter titles have to be equal.
LEAST_LENGTH = 8
MOST_EDITS = 2


def comparable(title: Column) -> Column:
    """A title in composed form, lower case and without outer spaces."""
    def composed(text: pd.Series) -> pd.Series:
        return text.map(lambda t: t if t is None or t.isascii() else unicodedata.normalize("NFC", t))

    return F.trim(F.lower(F.pandas_udf(composed, "string")(title)))


def _part(text: Column, length: Column, number: Column, shift: Column) -> tuple[Column, Column]:
    """Part 0, 1 or 2 of a title of ``length`` characters, and where it begins; the last one takes what remains."""
    third = F.floor(length / 3).cast("int")
    start = 1 + number * third + shift
    size = F.when(number == MOST_EDITS, length - MOST_EDITS * third).otherwise(third)
    return F.substring(text, start, size), start


def link_titles(movies: DataFrame, docs: DataFrame) -> DataFrame:
    """(movie_title, title_year, _id, distance) with the nearest document of the same year for every movie.

    ``movies`` has movie_title, title_year and a unique line_no.  An equal
    title always wins; else up to two characters may differ in titles of eight
    or more.  Ties go to the smallest _id; _id and distance are null without a
    candidate.

    Two edits leave one of three parts of a title as it is, at most two
    places further on.  So only titles of one year that share such a part are
    compared; documents with the same title are compared once.

    The parts take many times the room of the stored titles, from which Spark
    guesses their size, so the joins are told to merge rather than broadcast.
    """
    movies = movies.select("line_no", "movie_title", "title_year", comparable(F.col("movie_title")).alias("title"))
    docs = (docs.select(F.struct(F.col("year").alias("title_year")).alias("of"), comparable(F.col("title")).alias("other"), "_id")
            .groupBy("of", "other").agg(F.min("_id").alias("_id")))
    # A struct of a null year equals another.
    titles = movies.select("line_no", "title", F.struct("title_year").alias("of"))
    equal = (titles.join(docs.withColumnRenamed("other", "title").hint("merge"), ["title", "of"]).select("line_no", F.lit(0).alias("distance"), "_id"))

    numbers, shifts = (F.explode(F.array(*map(F.lit, values))) for values in (range(MOST_EDITS + 1), range(-MOST_EDITS, MOST_EDITS + 1)))
    key = ["of", "length", "number", "part"]
    parts = (docs.withColumn("length", F.char_length("other")).where(F.col("length") >= LEAST_LENGTH).withColumn("number", numbers)
             .withColumn("part", _part(F.col("other"), F.col("length"), F.col("number"), F.lit(0))[0]))
    part, start = _part(F.col("title"), F.col("length"), F.col("number"), F.col("shift"))
    tried = (titles.join(equal.hint("merge"), "line_no", "left_anti").where(F.char_length("title") >= LEAST_LENGTH)
             .withColumn("number", numbers).withColumn("shift", shifts)
             .withColumn("length", F.explode(F.sequence(F.char_length("title") - MOST_EDITS, F.char_length("title") + MOST_EDITS)))
             .where((F.col("length") >= LEAST_LENGTH) & (start >= 1)).select("line_no", "title", "of", "length", "number", part.alias("part")))
    near = (tried.join(parts.hint("merge"), key).select("line_no", "_id", F.levenshtein("title", "other", MOST_EDITS).alias("distance"))
            .where("distance between 1 and 2"))
    best = equal.unionByName(near).groupBy("line_no").agg(F.min(F.struct("distance", "_id")).alias("best"))
    return movies.join(best.hint("merge"), "line_no", "left").select("movie_title", "title_year", "best._id", "best.distance")
