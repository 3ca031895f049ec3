"""The movie extract and the keyed-totals text file.

The extract is pipe-separated text without a header: title, language, year,
country, budget, with ``-1`` for a missing value.  Values holding the
separator or a quote are quoted, and line breaks are written as ``\\n`` and
``\\r`` (a backslash as two), so every line reads back as five fields and files
can be split between lines; white space is written as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

EXTRACT_SEPARATOR = "|"
MISSING = "-1"
EXTRACT_COLUMNS = ["title", "language", "year", "country", "budget"]
_EXTRACT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in EXTRACT_COLUMNS])

_QUOTING = {"sep": EXTRACT_SEPARATOR, "header": "false", "quote": '"', "escape": '"',
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _one_line(text: Column) -> Column:
    for plain, written in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(plain), F.lit(written))
    return text


def _all_lines(text: Column) -> Column:
    """Undo ``_one_line``; what stands between two-backslash pairs holds only written line breaks."""
    def breaks(part: Column) -> Column:
        return F.replace(F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))

    return F.array_join(F.transform(F.split(text, r"\\\\"), breaks), "\\")


def write_extract(movies: DataFrame, path: str) -> None:
    """Write clean movies as the five-field extract at ``path`` (a new folder)."""
    (movies.select(_one_line(F.col("movie_title")).alias("title"), _one_line(F.col("language")).alias("language"),
                   F.col("title_year").cast("string").alias("year"), _one_line(F.col("country")).alias("country"),
                   F.col("budget").cast("string").alias("budget"))
     .write.mode("errorifexists")
     .options(**_QUOTING, nullValue=MISSING, emptyValue='""')
     .csv(path))


def read_extract(spark: SparkSession, path: str) -> DataFrame:
    """Read an extract back as five text columns, dropping lines without five fields.

    All five are parsed whatever columns are used, so the same lines are dropped each time.
    """
    lines = (spark.read.schema(_EXTRACT_SCHEMA)
             .options(**_QUOTING, mode="DROPMALFORMED", nullValue=None, columnPruning="false").csv(path))
    return lines.select([_all_lines(F.col(c)).alias(c) for c in EXTRACT_COLUMNS])


def keyed_total_lines(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """One text line per row: the keys as a JSON array, a tab, the value."""
    return df.select(F.concat_ws("\t", F.to_json(F.array(*keys)), F.col(value).cast("string")).alias("value"))


def write_keyed_totals(df: DataFrame, keys: list[str], value: str, path: str) -> None:
    keyed_total_lines(df, keys, value).write.mode("errorifexists").text(path)
