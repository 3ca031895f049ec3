"""Write the token ids of a corpus to compact binary files, and read them back.

Ids are replaced by their frequency rank, so the common ones are small numbers
that fit in one byte.  A rank is stored in as many bytes as it needs; how many
is told apart from the data, by control bytes that each hold the sizes of four
ranks.  A reader thus finds where all bytes belong by looking control bytes up
in a table, without a step for every id.

Files hold blocks, one after the other, each closed by a line feed:

    bytes                 content
    4 x 8                 documents, documents without an id, ids, bytes of data (little-endian)
    8 x documents         document ids, ascending; 0 where there is none, and those come first
    8 x documents         ids of each document
    ids / 4, rounded up   control bytes: two bits for each rank, its bytes less one, lowest bits first
    bytes of data         ranks, little-endian

The folder ``ranks`` beside the files lists which id each rank stands for.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marquee.llm.encoding import WordEncoder
from marquee.llm.tables import stored
from marquee.llm.words import slices
from marquee.session import new_run_dir

END_OF_DOCUMENT = 2
# Ids from which a block is closed; a block holds whole documents.
BLOCK_IDS = 2_000_000
BLOCKS_PER_FILE = 16

_SIZES = np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3
# For each control byte: which of the 16 bytes of four 32-bit numbers are stored.
_STORED = (np.arange(4) <= _SIZES[:, :, None]).reshape(256, 16)


def pack_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and data of unsigned 32-bit numbers."""
    padded = np.zeros(-(-len(ranks) // 4) * 4, dtype="<u4")
    padded[:len(ranks)] = ranks
    sizes = ((padded > 0xFF).astype(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)).reshape(-1, 4)
    control = sizes[:, 0] | sizes[:, 1] << 2 | sizes[:, 2] << 4 | sizes[:, 3] << 6
    return control.tobytes(), padded.view(np.uint8).reshape(-1, 16)[_STORED[control]].tobytes()


def unpack_ranks(control: np.ndarray, data: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` numbers that ``pack_ranks`` packed."""
    numbers = np.zeros((len(control), 16), dtype=np.uint8)
    numbers[_STORED[control]] = data
    return numbers.reshape(-1).view("<u4")[:n]


def _block(doc_ids: list[int | None], ids: list[np.ndarray], rank: np.ndarray) -> bytes:
    control, data = pack_ranks(rank[np.concatenate(ids)])
    sizes = np.array([len(own) for own in ids], dtype="<i8")
    head = np.array([len(ids), sum(i is None for i in doc_ids), sizes.sum(), len(data)], dtype="<i8")
    return b"".join([head.tobytes(), np.array([i or 0 for i in doc_ids], dtype="<i8").tobytes(), sizes.tobytes(), control, data])


def _blocks(content: memoryview) -> Iterator[tuple[list[int | None], np.ndarray, np.ndarray]]:
    """Document ids, ids of each document, and ranks of every block of a file."""
    at = 0

    def take(n: int, kind: str) -> np.ndarray:
        nonlocal at
        values = np.frombuffer(content, dtype=kind, count=n, offset=at)
        at += values.nbytes
        return values

    while at < len(content):
        n_docs, n_null, n_ids, n_bytes = take(4, "<i8").tolist()
        doc_ids, sizes = take(n_docs, "<i8").tolist(), take(n_docs, "<i8")
        ranks = unpack_ranks(take(-(-n_ids // 4), "u1"), take(n_bytes, "u1"), n_ids)
        if take(1, "u1")[0] != ord("\n") or sizes.sum() != n_ids:
            raise ValueError("damaged token file")
        yield [None] * n_null + doc_ids[n_null:], sizes, ranks


def write_token_files(docs: DataFrame, tokenizer_path: str, path: str) -> None:
    """Encode every document (doc_id, text) and write the ids to files in ``path``, by ascending doc_id.

    Each document ends with the closing token; null and empty texts consist of
    it.  Texts are encoded whole.  Documents without an id come first, and
    rows that share an id follow one another.  Ids of documents are integers.
    """
    # Most vocabularies fit in 16 bits, which halves what is stored and shuffled on the way.
    kind = "<u2" if max(Tokenizer.from_file(tokenizer_path).get_vocab().values()) < 1 << 16 else "<u4"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, close = WordEncoder.of(tokenizer_path), np.array([END_OF_DOCUMENT], dtype="<u4")
        for batch in batches:
            for part in slices(batch):
                ids = [np.r_[own, close].astype(kind).tobytes() for own in encoder.encode_each(part.column("text"))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, dtype=np.int64)
        for batch in batches:
            for own in batch.column("ids"):
                found = np.bincount(np.frombuffer(own.as_buffer(), dtype=kind))
                total = np.pad(total, (0, max(0, len(found) - len(total))))
                total[:len(found)] += found
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    encoded = stored(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, "doc_id long, ids binary")
                     .withColumn("row", F.monotonically_increasing_id()), new_run_dir(docs.sparkSession, "token-files"), "encoded")
    # At most as many rows as the tokenizer has tokens.
    ranked = (encoded.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))
              .orderBy(F.desc("n"), "id").toArrow().column("id").to_numpy())
    rank = np.zeros(ranked.max(initial=0) + 1, dtype=np.uint32)
    rank[ranked] = np.arange(len(ranked))

    def to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids: list[int | None] = []
        ids: list[np.ndarray] = []
        held = 0
        for batch in batches:
            for doc_id, own in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                doc_ids.append(doc_id)
                ids.append(np.frombuffer(own.as_buffer(), dtype=kind))
                held += len(ids[-1])
                if held >= BLOCK_IDS:
                    yield pa.RecordBatch.from_arrays([pa.array([_block(doc_ids, ids, rank)])], ["block"])
                    doc_ids, ids, held = [], [], 0
        if ids:
            yield pa.RecordBatch.from_arrays([pa.array([_block(doc_ids, ids, rank)])], ["block"])

    spark = docs.sparkSession
    spark.createDataFrame(pa.table({"rank": np.arange(len(ranked)), "id": ranked})).coalesce(1).write.parquet(f"{path}/ranks")
    # The row number splits rows that share an id over several ranges.
    (encoded.repartitionByRange(F.asc_nulls_first("doc_id"), "row").sortWithinPartitions(F.asc_nulls_first("doc_id"), "row")
     .select("doc_id", "ids").mapInArrow(to_blocks, "block binary").select(F.col("block").cast("string"))
     .write.option("maxRecordsPerFile", BLOCKS_PER_FILE).text(f"{path}/tokens"))


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Every document of the files in ``path``.

    Returns doc_id; start, the ids of all documents before it; n_tokens;
    ids_crc32 of its ids as little-endian unsigned 32-bit numbers; and, if
    asked for, the ids.
    """
    ranks = spark.read.parquet(f"{path}/ranks").orderBy("rank").toArrow()
    id_of = ranks.column("id").to_numpy().astype("<u4")
    names = ["part", "number", "before", "doc_id", "n_tokens", "ids_crc32", *["ids"] * with_ids]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, number, content in zip(*(batch.column(c) for c in ("part", "number", "content"))):
                before = 0
                for doc_ids, sizes, found in _blocks(memoryview(content.as_buffer())):
                    ids, ends = id_of[found], np.cumsum(sizes)
                    checks = [zlib.crc32(ids[a:b]) for a, b in zip((ends - sizes).tolist(), ends.tolist())]
                    columns = [pa.array([part.as_py()] * len(sizes), pa.int64()), pa.array([number.as_py()] * len(sizes), pa.int64()),
                               pa.array(before + ends - sizes), pa.array(doc_ids, pa.int64()), pa.array(sizes), pa.array(checks, pa.int64())]
                    if with_ids:
                        columns.append(pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(ids.astype(np.int32))))
                    before += int(sizes.sum())
                    yield pa.RecordBatch.from_arrays(columns, names)

    # Spark numbers the files in the order of the ranges they were written from.
    name = F.element_at(F.split("path", "/"), -1)
    files = spark.read.format("binaryFile").load(f"{path}/tokens").select(
        F.regexp_extract(name, r"^part-(\d+)", 1).cast("long").alias("part"),
        F.regexp_extract(name, r"-c(\d+)\.", 1).cast("long").alias("number"), "content")
    docs = stored(files.mapInArrow(decode, "part long, number long, before long, doc_id long, n_tokens long, ids_crc32 long"
                                   + ", ids array<int>" * with_ids), new_run_dir(spark, "token-files"), "decoded")
    # One row for each file.
    sums = docs.groupBy("part", "number").agg(F.sum("n_tokens").alias("n"))
    starts = sums.select("part", "number", (F.sum("n").over(Window.orderBy("part", "number")) - F.col("n")).alias("file_start"))
    return docs.join(starts, ["part", "number"]).select(
        "doc_id", (F.col("file_start") + F.col("before")).alias("start"), *names[4:])
