"""Pack tokenized documents into training sequences by minimum bin slack.

Each task packs the documents it reads, window by window, so no tokens are
shuffled.  A sequence starts with the longest piece left; a subset-sum over
the lengths left, held as bits of one number, finds the pieces that fill the
rest most closely.  Documents longer than a sequence are cut into whole
sequences first, and a piece is cut where no set of whole ones fills the room.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.encoding import WordEncoder
from marquee.llm.words import slices

SEQUENCE = 4096
END_OF_DOCUMENT = 2
PAD = 0
# Padding of a sequence that is accepted rather than cutting another piece to fill it.
SLACK = 8
# Tokens packed together: a task holds about so many at a time.
WINDOW_TOKENS = 4_000_000


def fill(room: int, counts: dict[int, int]) -> dict[int, int]:
    """The multiset of lengths, each at most as often as ``counts`` has it, whose sum is closest to ``room`` from below.

    Bit s of a number tells that some multiset sums to s.  Lengths are added one after the other
    (in powers of two of their count) until the room can be filled exactly; the way there is then traced back.
    """
    everything, reached, steps = (1 << (room + 1)) - 1, 1, []
    for length in sorted(counts, reverse=True):
        left, times = min(counts[length], room // length), 1
        while left and not reached >> room & 1:
            times = min(times, left)
            steps.append((length, times, reached))
            reached |= reached << (length * times) & everything
            left, times = left - times, 2 * times
        if reached >> room & 1:
            break
    total, used = reached.bit_length() - 1, {}
    for length, times, before in reversed(steps):
        if not before >> total & 1:
            used[length] = used.get(length, 0) + times
            total -= length * times
    return used


def pack(lengths: list[int]) -> list[list[tuple[int, int, int]]]:
    """Pack documents of the given lengths into sequences, each a list of pieces (document, start, length).

    When fewer tokens are left than a sequence holds, they go to shorter
    sequences whose lengths are powers of two, which need no padding.
    """
    done, pieces = [], defaultdict(list)
    for doc, n in enumerate(lengths):
        whole = n // SEQUENCE * SEQUENCE
        done.extend([(doc, at, SEQUENCE)] for at in range(0, whole, SEQUENCE))
        if n > whole:
            pieces[n - whole].append((doc, whole, n - whole))
    left = sum(length * len(own) for length, own in pieces.items())

    def take(length: int) -> tuple[int, int, int]:
        piece = pieces[length].pop()
        if not pieces[length]:
            del pieces[length]
        return piece

    def cut(piece: tuple[int, int, int], room: int) -> tuple[int, int, int]:
        """The piece's first ``room`` tokens; the others go back."""
        doc, start, length = piece
        if length > room:
            pieces[length - room].append((doc, start + room, length - room))
        return doc, start, min(length, room)

    while left:
        capacity, slack = (SEQUENCE, SLACK) if left >= SEQUENCE else (1 << (left.bit_length() - 1), 0)
        longest = max(pieces)
        sequence = [cut(take(longest), capacity)]
        room = capacity - sequence[0][2]
        used = fill(room, {length: len(own) for length, own in pieces.items() if length <= room}) if room else {}
        room -= sum(length * n for length, n in used.items())
        # A set that fills a sequence is used again as often as its lengths are left.
        again = 0
        if room <= slack and longest <= capacity and longest not in used:
            again = min([len(pieces.get(longest, ())), *(len(pieces[length]) // n - 1 for length, n in used.items())])
        for _ in range(1 + again):
            sequence = sequence or [take(longest)]
            sequence += [take(length) for length, n in used.items() for _ in range(n)]
            if room > slack:
                sequence.append(cut(take(min(length for length in pieces if length > room)), room))
            done.append(sequence)
            left -= sum(piece[2] for piece in sequence)
            sequence = []
    return done


_PIECE = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def packed_pieces(docs: DataFrame, tokenizer_path: str, with_ids: bool = False) -> DataFrame:
    """Tokenize and pack every document (doc_id, text); one row for each piece of a document.

    Returns doc_id; start, the document's tokens before the piece; length;
    ids_crc32 of the piece's ids as little-endian unsigned 32-bit numbers;
    doc_tokens, all tokens of the document with the closing one; sequence_id;
    offset in the sequence; and, if asked for, the ids.  Empty and null texts
    consist of the closing token.  Repeated rows and null ids are documents of
    their own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder.of(tokenizer_path)
        close = np.array([END_OF_DOCUMENT], dtype="<u4").tobytes()
        sequence = TaskContext.get().partitionId() << 33
        ids: list = []
        tokens: list[bytes] = []
        sizes = 0

        def emit() -> pa.RecordBatch:
            nonlocal sequence
            rows = []
            for pieces in pack([len(t) // 4 for t in tokens]):
                offset = 0
                for doc, start, length in pieces:
                    own = tokens[doc][4 * start:4 * (start + length)]
                    rows.append((ids[doc], start, length, zlib.crc32(own), len(tokens[doc]) // 4, sequence, offset, own))
                    offset += length
                sequence += 1
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), [id_type, *[pa.int64()] * 6])]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            if with_ids:
                flat = np.frombuffer(b"".join(r[7] for r in rows), dtype="<u4").astype(np.int32)
                bounds = np.cumsum([0, *(r[2] for r in rows)])
                columns.append(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(flat)))
                names.append("ids")
            return pa.RecordBatch.from_arrays(columns, names)

        id_type = pa.int64()
        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            for part in slices(batch):
                encoded = [own.tobytes() + close for own in encoder.encode_each(part.column("text"))]
                ids += part.column("doc_id").to_pylist()
                tokens += encoded
                sizes += sum(map(len, encoded)) // 4
                if sizes >= WINDOW_TOKENS:
                    yield emit()
                    ids, tokens, sizes = [], [], 0
        if tokens:
            yield emit()

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {_PIECE}" + ", ids array<int>" * with_ids
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, schema)


def token_sequences(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """The packed sequences themselves: sequence_id and its ids, padded unless their number is a power of two."""
    pieces = packed_pieces(docs, tokenizer_path, with_ids=True)
    ids = F.flatten(F.transform(F.array_sort(F.collect_list(F.struct("offset", "ids"))), lambda p: p["ids"]))
    whole = pieces.groupBy("sequence_id").agg(ids.alias("ids"))
    short = (F.size("ids") < SEQUENCE) & (F.bit_count(F.size("ids")) != 1)
    return whole.withColumn("ids", F.when(short, F.concat("ids", F.array_repeat(F.lit(PAD), SEQUENCE - F.size("ids"))))
                            .otherwise(F.col("ids")))
