"""Quality rules for documents, with repeated passages found by a suffix array.

All suffixes of a text that begin at a word are sorted; neighbours in that
order share the longest common prefixes, and each prefix shared by two of them
is a maximal repeated passage.  The words under such passages, counted once,
and the longest passage decide whether the document repeats itself too much.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import rows_where
from marquee.llm.words import Words, characters_before, find_words, mix, shingles, slices, utf8

WINDOW = 3                # words of the windows whose repetition the base rule counts
LEAST_WORDS = 50
MOST_REPEAT_PERCENT = 50

PASSAGE_WORDS = 20        # shorter repeats, such as a title that closes the text again, do not count
MOST_COVERED_PERCENT = 40
LONGEST_PASSAGE = 200

_SYMBOLS = np.zeros(256, dtype=bool)
_SYMBOLS[list(b"#*$%&|<>")] = True
_LINE_ENDS = np.zeros(256, dtype=bool)
_LINE_ENDS[10] = True

_MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
             "n_passage_words long, longest_passage long, base_failed boolean, kept boolean")


def _suffix_order(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes of each row whose first WINDOW words come twice in the row, in sorted order.

    Returns their first words' positions, the row of every word and the end of its row.
    Words compare by their hashes.  Each round sorts only suffixes that are still tied, by the
    rank of what follows their common part, which doubles.
    """
    row, ends = words.row, np.repeat(words.first[1:], words.count)
    hashes, _ = shingles(words, WINDOW)
    starts = np.flatnonzero(np.arange(len(row)) + WINDOW <= ends)
    keep = np.repeat(words.count >= WINDOW, np.where(words.count >= WINDOW, words.count - WINDOW + 1,
                                                     np.minimum(words.count, 1)))
    keys = mix(hashes[keep] ^ (row[starts].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
    order = np.argsort(keys)
    at, keys = starts[order], keys[order]

    def ranked(changes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each sorted suffix's group as the place of its first member, and whether it is tied."""
        first = np.flatnonzero(np.r_[True, changes])
        sizes = np.diff(np.r_[first, len(changes) + 1])
        return np.repeat(first, sizes), np.repeat(sizes > 1, sizes)

    if not len(at):
        return at, row, ends
    group, tied = ranked(keys[1:] != keys[:-1])
    rank = np.arange(-len(row), 0)   # the last words of a row have no window and tie with nothing
    rank[at] = group
    repeated, place = at[tied], group[tied]
    open_at, open_place, known = np.arange(len(repeated)), place, WINDOW
    while len(open_at):
        follow = repeated[open_at] + known
        inside = follow < ends[repeated[open_at]]
        after = np.where(inside, rank[np.where(inside, follow, 0)], -len(row) - 1)
        order = np.lexsort((after, open_place))
        moved, after = repeated[open_at][order], after[order]
        base = open_place[order]
        repeated[open_at] = moved
        group, tied = ranked((after[1:] != after[:-1]) | (base[1:] != base[:-1]))
        first_of_base = np.maximum.accumulate(np.where(np.r_[True, base[1:] != base[:-1]], np.arange(len(base)), 0))
        group = base + group - first_of_base
        rank[moved] = group
        open_at, open_place, known = open_at[tied], group[tied], 2 * known
    return repeated, row, ends


def _common_words(words: Words, a: np.ndarray, b: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Length in words of the longest common prefix of the suffixes at ``a`` and ``b`` (of one row each)."""
    room = np.minimum(ends[a] - a, ends[b] - b)
    sums = np.zeros(len(words.hash) + 1, dtype=np.uint64)
    base = np.uint64(0x9E3779B97F4A7C15)
    powers = np.concatenate([[np.uint64(1)], np.cumprod(np.full(len(words.hash), base))])
    np.cumsum(words.hash * powers[:-1], out=sums[1:])
    length = np.zeros(len(a), dtype=np.int64)
    step = 1 << int(room.max(initial=1)).bit_length()
    while step:
        i, j = a + length, b + length
        fits = length + step <= room
        x, y = np.where(fits, i + step, i), np.where(fits, j + step, j)
        low, high = np.minimum(i, j), np.maximum(i, j)
        left = np.where(i <= j, sums[x] - sums[i], sums[y] - sums[j])
        right = np.where(i <= j, sums[y] - sums[j], sums[x] - sums[i])
        length += np.where(fits & (left * powers[high - low] == right), step, 0)
        step >>= 1
    return length


def _per_row(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between the bounds of each row."""
    sums = np.zeros(len(values) + 1, dtype=np.int64)
    np.cumsum(values, out=sums[1:])
    return sums[first[1:]] - sums[first[:-1]]


def _covered(n: int, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Whether each of n words lies under one of the given runs."""
    change = np.bincount(starts, minlength=n + 1) - np.bincount(starts + lengths, minlength=n + 1)
    return np.cumsum(change[:n]) > 0


def measured(column: pa.Array) -> dict[str, np.ndarray]:
    """The columns of ``quality_verdicts`` but doc_id, for a slice of texts."""
    data, offsets = utf8(column)
    words = find_words(data, offsets)
    n = len(words.hash)
    characters = characters_before(data)
    lines = find_words(data, offsets, breaks=_LINE_ENDS)
    filled = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    line_row, line_hash = lines.row[filled], lines.hash[filled]
    order = np.lexsort((line_hash, line_row))
    again = (line_hash[order][1:] == line_hash[order][:-1]) & (line_row[order][1:] == line_row[order][:-1])

    suffixes, row, ends = _suffix_order(words)
    longest = np.zeros(n, dtype=np.int64)
    if len(suffixes):
        same = row[suffixes[1:]] == row[suffixes[:-1]]
        shared = np.where(same, _common_words(words, suffixes[:-1], suffixes[1:], ends), 0)
        longest[suffixes] = np.maximum(np.r_[0, shared], np.r_[shared, 0])
    passage = np.flatnonzero(longest >= PASSAGE_WORDS)
    peak = np.zeros(len(column), dtype=np.int64)
    np.maximum.at(peak, row[suffixes], longest[suffixes])
    n_words = words.count
    repeated = _per_row(_covered(n, suffixes, np.full(len(suffixes), WINDOW)), words.first)
    in_passages = _per_row(_covered(n, passage, longest[passage]), words.first)
    failed = (n_words < LEAST_WORDS) | (100 * repeated > MOST_REPEAT_PERCENT * n_words)
    repeats = (100 * in_passages > MOST_COVERED_PERCENT * n_words) | (peak > LONGEST_PASSAGE)
    return {"n_words": n_words,
            "word_chars": _per_row(characters[words.end] - characters[words.start], words.first),
            "n_symbols": _per_row(_SYMBOLS[data], offsets),
            "n_dup_lines": np.bincount(line_row[order][1:][again], minlength=len(column)),
            "n_repeat_words": repeated, "n_passage_words": in_passages, "longest_passage": peak,
            "base_failed": failed, "kept": ~failed & ~repeats}


def quality_verdicts(docs: DataFrame) -> DataFrame:
    """Measure every document (doc_id, text) and decide whether it is kept.

    Returns doc_id; n_words; word_chars, the code points in words; n_symbols;
    n_dup_lines, lines equal to an earlier one; n_repeat_words, words in
    windows of three that come twice; n_passage_words, words under repeated
    passages; longest_passage in words; base_failed, for texts that are too
    short or mostly repeated windows; kept, false for those and for texts
    whose repeated passages cover too much or are too long.  A null text
    counts as empty and fails.  Rows are independent of each other, so
    repeated rows and null ids get their own result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = measured(part.column("text"))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, found.values())],
                                                 ["doc_id", *found])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(run, f"doc_id {id_type}, {_MEASURES}")


def good_documents(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with all their columns."""
    return rows_where(docs, lambda part: measured(part.column("text"))["kept"])
