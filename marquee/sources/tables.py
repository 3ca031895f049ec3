"""Declared schemas of the catalogue and event tables, and a typed reader.

Every table is read with its declared schema rather than an inferred one, so
a job fails fast on a schema change and Spark skips the footer-merging pass.
Selecting columns after ``read_table`` prunes the Parquet scan to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(10, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# The movie CSV's 19 columns, in file order, all text as read.
MOVIE_CSV_COLUMNS = [
    "color", "director_name", "num_critic_for_reviews", "duration", "actor_2_name",
    "gross", "genres", "actor_1_name", "movie_title", "num_voted_users",
    "actor_3_name", "plot_keywords", "movie_imdb_link", "language", "country",
    "content_rating", "budget", "title_year", "imdb_score",
]

SCHEMAS: dict[str, T.StructType] = {
    "movie_rows": _struct(("line_no", _L), *[(c, _S) for c in MOVIE_CSV_COLUMNS]),
    "movie_docs": _struct(("_id", _S), ("title", _S), ("year", _I),
                          ("cast", T.ArrayType(_S)), ("genres", T.ArrayType(_S))),
    "film_pages": _struct(("page_id", _L), ("url", _S), ("fetched_at", _TS), ("html", _S)),
    "attendees": _struct(("attendee_id", _L), ("name", _S), ("phone", _S), ("email", _S),
                         ("signed_up_at", _TS)),
    "venues": _struct(("venue_id", _L), ("capacity", _I), ("address", _S), ("town", _S),
                      ("rent", _MONEY), ("features", _S)),
    "activities": _struct(("activity_id", _L), ("name", _S), ("address", _S), ("starts_at", _TS)),
    "artists": _struct(("artist_id", _L), ("name", _S), ("biography", _S)),
    "shows": _struct(("show_id", _L), ("name", _S), ("description", _S), ("starts_at", _TS),
                     ("price", _MONEY), ("venue_id", _L), ("activity_id", _L),
                     ("sold_out", T.BooleanType())),
    "attendance": _struct(("request_id", _L), ("show_id", _L), ("attendee_id", _L),
                          ("requested_at", _TS)),
    "bookings": _struct(("activity_id", _L), ("artist_id", _L), ("fee", _MONEY)),
    "cancellations": _struct(("show_id", _L), ("attendee_id", _L), ("cancelled_at", _TS)),
}

# The seven event tables, parents before children (the load order).
EVENT_TABLES = ["venues", "activities", "artists", "attendees", "shows", "attendance", "bookings"]


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table of ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_tables(spark: SparkSession, tables_dir: str, *names: str) -> dict[str, DataFrame]:
    return {name: read_table(spark, tables_dir, name) for name in names}
