"""Rank every document of a corpus for each item of a stated set, such as a benchmark, by the terms they share.

Only terms of the items matter to a score, besides a document's length.  So
documents are reduced to the counts of those terms (their bag) and a length
factor, and those equal in both are a class: they score alike for every item.
Copies, and texts that differ only in other words, are scored once.  Of a
class no more documents can be among the results than are asked for, and these
are the ones with the smallest ids.

Items are taken in blocks of bounded size, each against all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.tables import stored
from marquee.llm.words import NOT_LETTERS_OR_DIGITS, Words, find_words, ranges, slices, utf8
from marquee.session import new_run_dir

# Items and their terms, on average, that every task holds at once.
BLOCK_ITEMS = 5_000
BLOCK_TERMS = 500_000
# Scores that a task computes at once.
_CELLS = 1 << 21
# A term in at least this share of the items is multiplied out for all of them.
_COMMON = 1 / 32
# Stands for a missing doc_id, which thus comes first.
_NO_ID = -(1 << 63)


def _terms(texts: pa.Array) -> Words:
    return find_words(*utf8(texts), NOT_LETTERS_OR_DIGITS, lower=True)


def _item_terms(items: DataFrame) -> DataFrame:
    """Hashes of the distinct terms of each item (item_id, terms)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = _terms(part.column("text"))
                yield pa.RecordBatch.from_arrays(
                    [part.column("item_id").take(pa.array(words.row)), pa.array(words.hash.view(np.int64))], ["item_id", "term"])

    id_type = items.schema["item_id"].dataType.simpleString()
    return (items.select("item_id", F.col("text").cast("string")).mapInArrow(run, f"item_id {id_type}, term long")
            .distinct().groupBy("item_id").agg(F.collect_list("term").alias("terms")))


def _bags(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Each document's number of terms (n), and its bag: pairs of 32-bit numbers, a vocabulary term's place and its count."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = _terms(part.column("text"))
                place = np.minimum(np.searchsorted(vocabulary, words.hash), len(vocabulary) - 1)
                known = vocabulary[place] == words.hash
                pair, count = np.unique(words.row[known] * len(vocabulary) + place[known], return_counts=True)
                bag = np.stack([pair % len(vocabulary), count], axis=1).astype("<u4")
                ends = np.searchsorted(pair, np.arange(part.num_rows + 1) * len(vocabulary)).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(words.count),
                     pa.BinaryArray.from_buffers(pa.binary(), part.num_rows, [None, pa.py_buffer(8 * ends), pa.py_buffer(bag)])],
                    ["doc_id", "n", "bag"])

    return (docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, n long, bag binary"))


def _entries(bags: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, term and count of every entry of some bags."""
    sizes = np.array([len(bag) // 8 for bag in bags.to_pylist()], dtype=np.int64)
    term, count = np.frombuffer(b"".join(bags.to_pylist()), dtype="<u4").reshape(-1, 2).astype(np.int64).T
    return np.repeat(np.arange(len(sizes)), sizes), term, count


def _documents_with(bags: DataFrame, n_terms: int) -> np.ndarray:
    """Number of documents that hold each vocabulary term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, dtype=np.int64)
        for batch in batches:
            total += np.bincount(_entries(batch.column("bag"))[1], minlength=n_terms)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["term", "n"])

    found = bags.select("bag").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(n_terms, dtype=np.int64)
    total[found.column("term").to_numpy()] = found.column("n").to_numpy()
    return total


class _Scorer:
    """Scores classes of documents for the items of a block."""

    def __init__(self, items: list[np.ndarray], vocabulary: np.ndarray, weights: np.ndarray) -> None:
        self.weights, self.n_items = weights, len(items)
        item = np.repeat(np.arange(len(items)), [len(terms) for terms in items])
        term = np.searchsorted(vocabulary, np.concatenate(items))
        order = np.argsort(term, kind="stable")
        self.items = item[order]                                   # that hold term 0, then term 1, ...
        self.n_with = np.bincount(term, minlength=len(vocabulary))
        self.first = np.cumsum(self.n_with) - self.n_with
        common = np.flatnonzero(self.n_with >= max(2, _COMMON * len(items)))
        self.place = np.full(len(vocabulary), -1)                  # of a common term in the matrix
        self.place[common] = np.arange(len(common))
        self.holds = np.zeros((len(common), len(items)))
        of_common = self.place[term] >= 0
        self.holds[self.place[term[of_common]], item[of_common]] = 1

    def scores(self, bags: pa.Array, m: np.ndarray) -> np.ndarray:
        """Score of each class for each item; whole numbers far below 2**53, so exact as floats."""
        row, term, count = _entries(bags)
        value = (self.weights[term] * (1_000_000_000 * count // (1000 * count + 8 * m[row]))).astype(float)
        common = self.place[term] >= 0
        dense = np.zeros((len(m), len(self.holds)))
        dense[row[common], self.place[term[common]]] = value[common]
        row, term, value = row[~common], term[~common], value[~common]
        cell = np.repeat(row * self.n_items, self.n_with[term]) + self.items[ranges(self.first[term], self.n_with[term])]
        rare = np.bincount(cell, weights=np.repeat(value, self.n_with[term]), minlength=len(m) * self.n_items)
        return dense @ self.holds + rare.reshape(len(m), self.n_items)


def _best(item: np.ndarray, doc_id: np.ndarray, score: np.ndarray, results: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best documents of each item, equal scores by ascending id."""
    order = np.lexsort((doc_id, -score, item))
    item, doc_id, score = item[order], doc_id[order], score[order]
    kept = np.arange(len(item)) - np.searchsorted(item, item) < results
    return item[kept], doc_id[kept], score[kept]


def _search_block(docs: DataFrame, item_ids: pa.Array, items: list[np.ndarray], results: int, folder: str) -> DataFrame:
    vocabulary = np.unique(np.concatenate(items))
    bags = stored(_bags(docs, vocabulary), folder, "bags")
    n_docs, n_terms = bags.where("n > 0").agg(F.count("*"), F.sum("n")).first()
    weights = np.array([math.floor(1000 * math.log((2 * (n_docs or 0) + 2) / (2 * n + 1)))
                        for n in _documents_with(bags, len(vocabulary)).tolist()])
    wide = "decimal(38,0)"
    relative = F.call_function("div", F.col("n").cast("decimal(18,0)") * F.lit(90 * (n_docs or 0)).cast("decimal(20,0)"),
                               F.lit(n_terms or 1).cast(wide))
    alike = ["hash", "m", "bag"]
    # The hash deals classes to tasks; that their bags are the same is compared in full.
    classes = (bags.where(F.octet_length("bag") > 0).withColumn("m", 10 + relative).withColumn("hash", F.xxhash64("m", "bag"))
               .withColumn("place", F.row_number().over(Window.partitionBy(alike).orderBy("doc_id"))).where(F.col("place") <= results)
               .groupBy(alike).agg(F.sort_array(F.collect_list("doc_id")).alias("doc_ids")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _Scorer(items, vocabulary, weights)
        at_once = max(1, _CELLS // len(items))
        best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        least = np.ones(len(items))                                # a document needs this score to be among the best
        for batch in batches:
            for start in range(0, batch.num_rows, at_once):
                part = batch.slice(start, at_once)
                scores = scorer.scores(part.column("bag"), part.column("m").to_numpy())
                row, item = np.nonzero(scores >= least)
                members = part.column("doc_ids")
                size, ids = members.value_lengths().to_numpy().astype(np.int64), members.flatten().to_numpy()
                new = (np.repeat(item, size[row]), ids[ranges((np.cumsum(size) - size)[row], size[row])], np.repeat(scores[row, item], size[row]))
                best = _best(*(np.concatenate(x) for x in zip(best, new)), results)
                full = np.flatnonzero(np.bincount(best[0], minlength=len(items)) == results)
                least[full] = best[2][np.searchsorted(best[0], full, side="right") - 1]
        yield pa.RecordBatch.from_arrays(
            [item_ids.take(pa.array(best[0])), *(pa.array(x.astype(np.int64)) for x in best)], ["item_id", "item", "doc_id", "score"])

    id_type = docs.sparkSession.createDataFrame(pa.table({"item_id": item_ids})).schema["item_id"].dataType.simpleString()
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    return (classes.select("m", "bag", "doc_ids").mapInArrow(run, f"item_id {id_type}, item long, doc_id long, score long")
            .withColumn("rank", rank).where(F.col("rank") <= results)
            .select("item_id", "rank", F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), "score"))


def search(docs: DataFrame, items: DataFrame, results: int = 10) -> DataFrame:
    """The ``results`` highest-scoring documents (doc_id, text) for each item (item_id, text).

    Returns item_id, rank from 1, doc_id and score.  Terms are runs of letters
    and digits, with only A-Z lower-cased.  A term counts more the fewer
    documents hold it, and the more often it occurs in a document for its
    length.  Equal scores rank by doc_id; documents without an id come first
    among them, and rows that share an id are documents of their own.  Only
    scores above 0 are listed, so an item without known terms has no rows.
    Rows that share an item_id are one item.  Null texts are empty.
    """
    folder = new_run_dir(docs.sparkSession, "search")
    items = stored(_item_terms(items), folder, "items")
    n_items, n_terms = items.agg(F.count("*"), F.sum(F.size("terms"))).first()
    blocks = max(1, -(-n_items // BLOCK_ITEMS), -(-(n_terms or 0) // BLOCK_TERMS))
    found = docs.sparkSession.createDataFrame([], f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long")
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        if own.num_rows:
            terms = [np.array(x, dtype=np.int64).view(np.uint64) for x in own.column("terms").to_pylist()]
            found = found.unionByName(_search_block(docs, own.column("item_id").combine_chunks(), terms, results, f"{folder}/{block}"))
    return found
