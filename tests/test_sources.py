"""Round trips through the CSV and collection sources."""

import os

from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.sources import csv as cs
from marquee.sources.collections import materialize, read_documents
from marquee.sources.tables import MOVIE_CSV_COLUMNS, read_table
from tests.helpers import rows_of


def test_raw_csv_round_trip_keeps_file_order(spark, small_dir, scratch):
    table = read_table(spark, small_dir, "movie_rows")
    ordered = table.orderBy("line_no").select(*MOVIE_CSV_COLUMNS).toPandas()
    ordered.to_csv(f"{scratch}/movies.csv", index=False)
    back = cs.read_raw(spark, f"{scratch}/movies.csv")
    assert back.columns == ["line_no", *MOVIE_CSV_COLUMNS]
    got = back.orderBy("line_no").select(*MOVIE_CSV_COLUMNS).toPandas().fillna("\0")
    assert got.equals(ordered.fillna("\0").astype(object))
    lines = [r.line_no for r in back.select("line_no").collect()]
    assert sorted(lines) == list(range(2, len(ordered) + 2))


def test_raw_csv_numbers_across_files_and_splits(spark, scratch):
    os.makedirs(f"{scratch}/many")
    for part in range(3):
        with open(f"{scratch}/many/part-{part}.csv", "w") as f:
            f.write("a,b\n" + "".join(f"{part},{i}\n" for i in range(200)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        rows = cs.read_raw(spark, f"{scratch}/many").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    order = [(int(r.a), int(r.b)) for r in sorted(rows, key=lambda r: r.line_no)]
    assert order == [(p, i) for p in range(3) for i in range(200)]
    assert sorted(r.line_no for r in rows) == list(range(2, 602))


def test_missing_csv_raises(spark, scratch):
    try:
        cs.read_raw(spark, f"{scratch}/absent.csv")
    except Exception:
        return
    raise AssertionError("a missing file must raise")


def test_load_table_with_quoted_newlines_crlf_and_flags(spark, scratch):
    text = ('id,name,flag,at\r\n1,"two\r\nlines, and ""quotes""",1,2023-01-02 03:04:05\r\n'
            '2,plain,0,2023-05-06 07:08:09\r\n')
    with open(f"{scratch}/t.csv", "w", newline="") as f:
        f.write(text)
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                           T.StructField("flag", T.BooleanType()), T.StructField("at", T.TimestampNTZType())])
    got = cs.load_table(spark, f"{scratch}/t.csv", schema).orderBy("id").collect()
    assert [(r.id, r.flag) for r in got] == [(1, True), (2, False)]
    # The parser may normalise a quoted CRLF to LF; the line break itself must survive.
    assert got[0].name.replace("\r\n", "\n") == 'two\nlines, and "quotes"'
    assert str(got[1].at) == "2023-05-06 07:08:09"


def test_inferred_types(spark, scratch):
    with open(f"{scratch}/i.csv", "w") as f:
        f.write("n,x,s\n1,1.5,a\n2,2.5e6,b\n")
    types = dict(cs.read_inferred(spark, f"{scratch}/i.csv").dtypes)
    assert types == {"n": "int", "x": "double", "s": "string"}


def test_materialize_and_read_documents(spark, small_dir, scratch):
    docs = read_table(spark, small_dir, "movie_docs").filter(F.col("year") > 2000)
    stored = materialize(docs, f"{scratch}/docs")
    assert rows_of(stored) == rows_of(read_documents(spark, f"{scratch}/docs"))
    assert rows_of(stored) == rows_of(docs)


def test_movie_flow_from_csv_equals_flow_from_parquet(spark, small_dir, scratch):
    from marquee.operators import movies as mv
    from marquee.sources import extract as ex

    table = read_table(spark, small_dir, "movie_rows")
    table.orderBy("line_no").select(*MOVIE_CSV_COLUMNS).toPandas().to_csv(f"{scratch}/movies.csv", index=False)
    from_csv = mv.clean_movies(cs.read_raw(spark, f"{scratch}/movies.csv"))
    from_table = mv.clean_movies(table)
    # The CSV numbers data lines from 2, as the table does; equal rows give equal results.
    assert rows_of(from_csv.drop("line_no")) == rows_of(from_table.drop("line_no"))
    ex.write_extract(from_csv, f"{scratch}/extract")
    totals = mv.budget_totals(ex.read_extract(spark, f"{scratch}/extract"))
    assert rows_of(totals) == rows_of(mv.budget_totals(
        from_table.selectExpr("movie_title AS title", "coalesce(language, '-1') AS language",
                              "coalesce(CAST(title_year AS STRING), '-1') AS year",
                              "coalesce(country, '-1') AS country", "coalesce(CAST(budget AS STRING), '-1') AS budget")))


def test_event_tables_load_back_from_multiline_csv(spark, small_dir, scratch):
    from marquee.sources.tables import SCHEMAS

    for name in ("venues", "activities", "shows"):
        table = read_table(spark, small_dir, name)
        frame = table.toPandas()
        for field in SCHEMAS[name].fields:
            if isinstance(field.dataType, T.BooleanType):
                frame[field.name] = frame[field.name].map({True: "1", False: "0"})
            elif isinstance(field.dataType, (T.IntegerType, T.LongType)):
                frame[field.name] = frame[field.name].astype("Int64")
        frame.to_csv(f"{scratch}/{name}.csv", index=False, lineterminator="\r\n")
        back = cs.load_table(spark, f"{scratch}/{name}.csv", SCHEMAS[name])
        normal = F.regexp_replace  # quoted CRLF inside a value may come back as LF
        cols = [normal(F.col(c), "\r\n", "\n").alias(c) if t == "string" else F.col(c) for c, t in table.dtypes]
        assert rows_of(back.select(*cols)) == rows_of(table.select(*cols))
