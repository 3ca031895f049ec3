"""WARC archives written and read by Spark, with record boundaries verified.

An archive is read in splits that begin anywhere, so records are found by
their magic line.  That line may also occur inside a payload, up to a whole
archived archive.  Every occurrence is therefore only a candidate: its header
tells where the record ends and the next one must begin.  Following these
links from the start of each file, by pointer jumping, reaches the true
records and nothing else; candidates in between are payload.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.tables import small_side, stored
from marquee.session import new_run_dir

MAGIC = "WARC/1.0\r\n"
BREAK = "\r\n\r\n"
# Equal payloads of at least so many bytes are stored once as a response; the others revisit it.
LEAST_REVISIT_BYTES = 100


def write_archives(pages: DataFrame, path: str) -> None:
    """Write one record per row of ``pages`` (page_id, url, html) to uncompressed archives in the folder ``path``.

    The payload is the html in UTF-8, empty for a null one.  Of records with
    equal payloads, the one with the smallest page_id is a response and the
    others are revisits that name it; they carry the payload too, so every
    record can be read by itself.  Line breaks in urls are dropped.
    """
    digest = F.sha2(F.encode("html", "UTF-8"), 256)
    pages = pages.select(F.col("page_id").cast("long"), F.regexp_replace("url", r"[\r\n]", "").alias("url"),
                         F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")).withColumn("digest", digest)
    repeated = stored(pages.where(F.octet_length("html") >= LEAST_REVISIT_BYTES).groupBy("digest")
                      .agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null").drop("n"),
                      new_run_dir(pages.sparkSession, "warc"), "repeated")
    revisits = F.col("first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first"))

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value)          # null, and so left out, without a value

    header = F.concat_ws(
        "\r\n", F.lit(MAGIC.strip()), line("WARC-Type", F.when(revisits, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(F.lit("<urn:page:"), "page_id", F.lit(">"))),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")), line("WARC-Target-URI", F.col("url")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        F.when(revisits, line("WARC-Refers-To", F.concat(F.lit("<urn:page:"), "first", F.lit(">")))),
        F.lit("Content-Type: text/html"), line("Content-Length", F.octet_length("html").cast("string")))
    (pages.join(small_side(repeated), "digest", "left").select(F.concat(header, F.lit(BREAK), "html"))
     .write.option("lineSep", BREAK).text(path))


def _field(name: str) -> Column:
    """A header field's value, null if the header lacks it."""
    found = F.regexp_extract("head", rf"(?im)^{name}:[ \t]*(.*?)[ \t]*$", 1)
    return F.when(found != "", found)


def _verify(table: pa.Table) -> pa.Table:
    """The record that each segment of one file belongs to, for segments that aren't a whole record."""
    order = np.lexsort((table.column("pos").to_numpy(), table.column("block").to_numpy()))
    pos, size = (table.column(c).to_numpy()[order] for c in ("pos", "n_bytes"))
    # The first segment is what precedes the first magic; each later one begins with a magic line.
    start = np.cumsum(np.r_[0, size]) + len(MAGIC) * np.r_[0, np.arange(len(size))]
    end, start = start[-1], start[:-1]
    candidates, span = start[1:], table.column("span").to_numpy(zero_copy_only=False)[order][1:]
    if not len(candidates):
        return pa.table({"pos": pos, "record": pa.array([None] * len(pos), pa.int64())})
    successor = candidates + np.nan_to_num(span.astype(float), nan=-1).astype(np.int64)
    after = np.searchsorted(candidates, successor)
    valid = ~np.isnan(span.astype(float)) & (successor > candidates) & (
        (successor == end) | (candidates[np.minimum(after, len(candidates) - 1)] == successor))
    # Node n is the end of the file, node n + 1 a damaged place.
    n = len(candidates)
    jump = np.r_[np.where(valid, np.where(successor == end, n, after), n + 1), n, n + 1]
    reached = np.zeros(n + 2, dtype=bool)
    reached[0] = True
    for _ in range(n.bit_length() + 1):
        reached[jump[reached]] = True
        jump = jump[jump]
    if reached[n + 1] or start[1]:
        raise ValueError(f"damaged archive {table.column('file')[0]}: a record doesn't end where the next one begins")
    owner = np.maximum.accumulate(np.where(reached[:n], np.arange(n), 0))
    split = np.bincount(owner, minlength=n)[owner] > 1
    return pa.table({"pos": np.r_[pos[:1], pos[1:][split]],
                     "record": pa.array([None, *pos[1:][owner[split]].tolist()], pa.int64())})


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the uncompressed archives in ``path``: its header's text (head) and payload (binary).

    Files of any size are read in splits.  Only sizes and places go to the
    task that verifies a file, and only records whose payload holds the magic
    line are put together again from their parts.  A damaged file raises.
    """
    folder = new_run_dir(spark, "warc")
    head = F.substring_index("value", BREAK, 1)
    length = F.regexp_extract(head, r"(?im)^Content-Length:[ \t]*(\d+)[ \t]*$", 1).try_cast("long")
    segments = stored(
        spark.read.option("lineSep", MAGIC).text(path)
        .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
                F.monotonically_increasing_id().alias("pos"), F.octet_length("value").cast("long").alias("n_bytes"),
                (F.octet_length(head) + length + len(MAGIC) + 2 * len(BREAK)).alias("span")), folder, "segments")
    parts = stored(segments.select("file", "block", "pos", "n_bytes", "span").groupBy("file")
                   .applyInArrow(_verify, "pos long, record long"), folder, "parts")
    whole = segments.join(small_side(parts.select("pos")), "pos", "left_anti").select("value")
    joined = (segments.select("pos", "value").join(small_side(parts.where("record is not null")), "pos").groupBy("record")
              .agg(F.array_sort(F.collect_list(F.struct("pos", "value"))).alias("parts"))
              .select(F.array_join(F.transform("parts", lambda p: p["value"]), MAGIC).alias("value")))
    from_byte = F.octet_length("head") + len(BREAK) + 1
    payload = F.substring(F.col("value").cast("binary"), from_byte, _field("Content-Length").cast("int"))
    return whole.unionByName(joined).withColumn("head", head).select("head", payload.alias("payload"))


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive ``pages`` and read the archives back: one row per record.

    Returns page_id, payload_bytes, payload_digest (SHA-256 of the payload as
    read), record_type, refers_to (the response that a revisit repeats) and
    url.  Rows without page_id have records without an id.
    """
    path = f"{new_run_dir(pages.sparkSession, 'warc')}/archives"
    write_archives(pages, path)

    def page(name: str) -> Column:
        return F.regexp_extract(F.coalesce(_field(name), F.lit("")), r"^<urn:page:(-?\d+)>$", 1).try_cast("long")

    return read_archives(pages.sparkSession, path).select(
        page("WARC-Record-ID").alias("page_id"), F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"), _field("WARC-Type").alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"), _field("WARC-Target-URI").alias("url"))
