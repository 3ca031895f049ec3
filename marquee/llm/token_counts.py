"""Token counts of the sections of documents.

A document is encoded once, as a whole, since tokens depend on what stands
around them.  Its tokens' character spans are then joined to the sections'
spans.  A token that crosses a boundary counts for the section that holds most
of its bytes; of equals, the first.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.words import characters_before, slices, utf8

# How the vocabulary's texts were split before its merges were learnt.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_encodings: dict[str, tuple[tiktoken.Encoding, np.ndarray]] = {}


def byte_encoding(path: str) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The byte-level encoding of a rank file and each token's length in bytes, kept by the Python worker."""
    if path not in _encodings:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        sizes = np.zeros(max(ranks.values()) + 1, dtype=np.int64)
        sizes[list(ranks.values())] = [len(token) for token in ranks]
        encoding = tiktoken.Encoding("corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        _encodings[path] = encoding, sizes
    return _encodings[path]


def tokens_per_section(ends: np.ndarray, token_ends: np.ndarray) -> np.ndarray:
    """Tokens of each section, given where sections and tokens end; both cover the same bytes without gaps."""
    starts = np.r_[0, token_ends][:-1].astype(np.int64)
    first = np.searchsorted(ends, starts, side="right")
    last = np.searchsorted(ends, token_ends, side="left")
    owner = first.copy()
    for token in np.flatnonzero(last > first):
        cuts = np.r_[starts[token], ends[first[token]:last[token]], token_ends[token]]
        owner[token] += int(np.argmax(np.diff(cuts)))
    return np.bincount(owner, minlength=len(ends))


def section_tokens(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Tokens of every line of every document (doc_id, text).

    Returns doc_id; section, the line's number from 0; start and end in code
    points, the line break included; n_tokens; doc_tokens of the whole
    document, which the sections add up to.  Empty and null texts have one
    empty section.  Repeated rows and null ids are documents of their own.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, sizes = byte_encoding(ranks_path)
        for batch in batches:
            for part in slices(batch):
                data, offsets = utf8(part.column("text"))
                before = characters_before(data)
                breaks = np.flatnonzero(data == 10) + 1
                rows, columns = [], []
                for i, text in enumerate(part.column("text").to_pylist()):
                    low, high = offsets[i], offsets[i + 1]
                    own = breaks[np.searchsorted(breaks, low, side="right"):np.searchsorted(breaks, high)]
                    ends = np.r_[own, high]
                    token_ends = np.cumsum(sizes[encoding.encode_ordinary(text)]) if text else np.zeros(0, np.int64)
                    counts = tokens_per_section(ends - low, token_ends)
                    places = before[np.r_[low, ends]] - before[low]
                    rows.append(np.full(len(ends), i))
                    columns.append((np.arange(len(ends)), places[:-1], places[1:], counts, np.full(len(ends), len(token_ends))))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id").take(pa.array(np.concatenate(rows))),
                     *[pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*columns)]],
                    ["doc_id", "section", "start", "end", "n_tokens", "doc_tokens"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        run, f"doc_id {id_type}, section long, start long, end long, n_tokens long, doc_tokens long")
