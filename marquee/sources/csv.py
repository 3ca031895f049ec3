"""CSV sources: raw text rows in file order, typed inference, and table loads.

``read_raw`` keeps every value as text and numbers the data lines in file
order without a global sort: each file split knows its file and byte offset,
rows within a split keep their order, so a line's number is the count of
lines in earlier splits plus its position in its own split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Stands for an empty field while a file is read; no text holds it.
NO_VALUE = "\0"


def _strings(columns: list[str]) -> T.StructType:
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def header_of(spark: SparkSession, path: str) -> list[str]:
    """Column names from the header line of the CSV at ``path`` (one line read)."""
    first = spark.read.option("header", "true").csv(path).columns
    if not first:
        raise FileNotFoundError(f"no CSV header found at {path}")
    return first


def read_raw(spark: SparkSession, path: str, columns: list[str] | None = None, multi_line: bool = False) -> DataFrame:
    """All-text rows of a UTF-8 CSV with a header, plus ``line_no`` in file order.

    ``line_no`` counts the header as line 1, so the first data line is 2;
    several files are numbered one after another in path order.  An
    unreadable or missing path raises instead of yielding an empty table.
    With ``multi_line``, values may hold line breaks; such files are read
    whole, so large tables should come as many files.
    """
    columns = columns or header_of(spark, path)
    rows = (spark.read.schema(_strings(columns)).option("header", "true").option("escape", '"')
            .option("encoding", "UTF-8").option("multiLine", multi_line).csv(path)
            .withColumn("_file", F.input_file_name())
            .withColumn("_start", F.input_file_block_start())
            .withColumn("_pos", F.monotonically_increasing_id()))
    splits = rows.groupBy("_file", "_start").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_base"))
    earlier = Window.orderBy("_file", "_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    numbered = rows.join(offsets, ["_file", "_start"])
    line_no = (F.col("_offset") + (F.col("_pos") - F.col("_base")) + F.lit(2)).alias("line_no")
    return numbered.select(line_no, *columns)


def read_inferred(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """A CSV with a header, each column's type inferred from its values."""
    return (spark.read.option("header", "true").option("inferSchema", "true").option("escape", '"')
            .option("multiLine", multi_line).csv(path))


def load_table(spark: SparkSession, path: str, schema: T.StructType,
               timestamp_format: str | None = None) -> DataFrame:
    """Bulk-load a typed table from CSV: header skipped, fields by position.

    Quoted commas, quotes and line breaks are accepted, with LF or CRLF line
    ends.  Text is kept exactly; an empty field is null and a quoted empty one
    is empty text.  Booleans stored as 0/1 are read as text and converted, since a
    boolean column would turn them into nulls.  A multi-line file cannot be
    split, so large loads should come as many files.
    """
    as_text = T.StructType([T.StructField(f.name, T.StringType() if isinstance(f.dataType, T.BooleanType)
                                          else f.dataType, True) for f in schema.fields])
    reader = (spark.read.schema(as_text).option("header", "true").option("multiLine", "true")
              .option("escape", '"').option("nullValue", NO_VALUE).option("emptyValue", ""))
    if timestamp_format:
        reader = reader.option("timestampNTZFormat", timestamp_format).option("timestampFormat", timestamp_format)
    df = reader.csv(path)
    out = []
    for f in schema.fields:
        if isinstance(f.dataType, T.BooleanType):
            c = F.trim(F.col(f.name))
            out.append(F.when(c.isin("1", "true", "TRUE"), F.lit(True))
                       .when(c.isin("0", "false", "FALSE"), F.lit(False)).alias(f.name))
        else:
            out.append(F.col(f.name))
    return df.select(*out)
