"""Score documents by the cross-entropy difference of two n-gram models.

A target model is estimated from documents that are as wanted, a background
model from all of them, in the same passes, with the same smoothing and over
one shared vocabulary.  A document's score is the mean over its words of the
loss under the target model minus the loss under the background model: the
lower, the more it reads like the target.

Counts cover every document, and every word and word pair that occurs twice is
in the models, so they grow with the corpus.  They are a stored table of what
each word and pair adds to a text's losses.  Documents are joined to it by
their distinct words and pairs; only the most frequent ones, of which there is
a bounded number, are looked up in memory instead.

Pairs and rare terms are many, so they are shuffled as compressed arrays, each
with the hashes of one part of all hashes, and pairs are counted in two passes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.llm.tables import shuffles_removed, small_side, stored
from marquee.llm.words import Words, find_words, mix, slices, utf8
from marquee.session import new_run_dir

# Least count of a vocabulary word or a modelled pair, at every size of the corpus.
LEAST_COUNT = 2
# Words and pairs from this share of all running words on are looked up in memory.
COMMON_SHARE = 2e-6
# Weight of a pair's own frequency against that of its second word.
PAIR_WEIGHT = 0.6

_START = np.uint64(0)            # stands before a document's first word
_COUNT_TOKENS = 2_000_000        # tokens that a task counts together before it hands the counts on
_HELD_TERMS = 1_000_000          # terms that a task sorts, packs or sums together
_PASSES = 2                      # passes over the texts in which pairs are counted, each with its share of the hashes
_LOOKUP_TASKS = 16               # least number of tasks that look terms up; each gives up to one row for every document
_LEAST_PARTS = 64                # least number of parts into which hashes are cut, so that tasks get equal shares


@dataclass
class Models:
    """What words and pairs add to the losses under target and background, beyond a word outside the vocabulary."""

    terms: DataFrame             # from stored counts: of (hash), count, target_part, background_part
    common: np.ndarray           # sorted hashes of the most frequent terms
    common_parts: np.ndarray     # (2, common + 1): their parts; last: 0 for all others
    other: np.ndarray            # both losses of a word outside the vocabulary


def _words_before(words: Words) -> np.ndarray:
    before = np.r_[_START, words.hash[:-1]]
    before[words.first[:-1][words.count > 0]] = _START
    return before


def _pair_hash(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return first ^ (second << np.uint64(1) | second >> np.uint64(63))


def _pack(values: np.ndarray) -> bytes:
    """64-bit values as compressed bytes, all first bytes before all second ones."""
    return pa.compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T), codec="zstd", asbytes=True)


def _unpack(packed: bytes, n: int, kind: type) -> np.ndarray:
    data = np.frombuffer(pa.decompress(packed, 8 * n, codec="zstd"), np.uint8)
    return np.ascontiguousarray(data.reshape(8, n).T).view(kind).ravel()


def _in_parts(parts: int, terms: np.ndarray, *columns: np.ndarray) -> Iterator[tuple]:
    """For each part with any hashes: its number, their number, and packed the sorted hashes and their columns of 64-bit values."""
    order = np.argsort(terms)
    terms, columns = terms[order], [x[order] for x in columns]
    part = _part(terms, parts)
    cuts = np.flatnonzero(np.r_[True, part[1:] != part[:-1], True]) if len(part) else []
    for start, end in zip(cuts[:-1], cuts[1:]):
        steps = np.diff(terms[start:end], prepend=np.uint64(0))
        yield int(part[start]), int(end - start), _pack(steps), *(_pack(x[start:end]) for x in columns)


def _part(terms: np.ndarray, parts: int) -> np.ndarray:
    """Which of ``parts`` equal ranges of all hashes each hash is in."""
    return ((terms >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def _hashes(packed: bytes, n: int) -> np.ndarray:
    return np.cumsum(_unpack(packed, n, np.uint64), dtype=np.uint64)


def _word_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of words and document starts (of) in all documents and in target ones."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def emit() -> pa.RecordBatch:
            wanted, words = (np.concatenate(x) for x in zip(*held))
            held.clear()
            of, index = np.unique(words, return_inverse=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(of.view(np.int64)), pa.array(np.bincount(index)),
                 pa.array(np.bincount(index, weights=wanted).astype(np.int64))], ["of", "background", "target"])

        for batch in batches:
            for part in slices(batch):
                wanted = part.column("wanted").to_numpy(zero_copy_only=False)
                words = find_words(*utf8(part.column("text")), lower=True)
                starts = np.flatnonzero(words.count)
                held.append((wanted[np.r_[words.row, starts]], np.r_[words.hash, np.full(len(starts), _START)]))
                if sum(len(x[0]) for x in held) >= _COUNT_TOKENS:
                    yield emit()
        if held:
            yield emit()

    return (docs.mapInArrow(run, "of long, background long, target long")
            .groupBy("of").agg(F.sum("background").alias("background"), F.sum("target").alias("target")))


def _summed(terms: np.ndarray, first: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each distinct pair once, with its first word and the sums of its counts."""
    of, at, index = np.unique(terms, return_index=True, return_inverse=True)
    return of, first[at], *(np.bincount(index, x, len(of)).astype(np.int64) for x in counts)


def _pair_counts(docs: DataFrame, share: int, parts: int) -> DataFrame:
    """Occurrences of the pairs (first, second) in one of the shares of all hashes, if there are enough to model them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def emit() -> pa.RecordBatch:
            wanted, first, terms = (np.concatenate(x) for x in zip(*held))
            held.clear()
            rows = list(_in_parts(parts, *_summed(terms, first, np.ones(len(terms)), wanted)))
            return pa.RecordBatch.from_pylist([dict(zip(packed.names, row)) for row in rows], packed)

        for batch in batches:
            for part in slices(batch):
                wanted = part.column("wanted").to_numpy(zero_copy_only=False)
                words = find_words(*utf8(part.column("text")), lower=True)
                before = _words_before(words)
                terms = _pair_hash(before, words.hash)
                own = _part(terms, _PASSES) == share
                held.append((wanted[words.row[own]], before[own], terms[own]))
                if sum(len(x[0]) for x in held) >= _COUNT_TOKENS:
                    yield emit()
        if held:
            yield emit()

    def merge(table: pa.Table) -> pa.Table:
        rows = [(_hashes(r["of"], r["n"]), *(_unpack(r[x], r["n"], kind) for x, kind in
                                           (("first", np.uint64), ("background", np.int64), ("target", np.int64))))
                for r in table.to_pylist()]
        of, first, background, target = _summed(*(np.concatenate(x) for x in zip(*rows)))
        second = of ^ first
        second = second >> np.uint64(1) | second << np.uint64(63)
        kept = background >= LEAST_COUNT
        return pa.table({"first": first[kept].view(np.int64), "second": second[kept].view(np.int64),
                         "background": background[kept], "target": target[kept]})

    packed = pa.schema([("part", pa.int64()), ("n", pa.int64()), *((x, pa.binary()) for x in ("of", "first", "background", "target"))])
    return (docs.mapInArrow(run, "part long, n long, of binary, first binary, background binary, target binary")
            .groupBy("part").applyInArrow(merge, "first long, second long, background long, target long"))


def train(docs: DataFrame, target_ids: DataFrame) -> Models:
    """Estimate both models from documents (doc_id, text) and the ids (doc_id) of the target's documents."""
    folder = new_run_dir(docs.sparkSession, "language-model")
    ids = stored(target_ids.where("doc_id is not null").select(F.col("doc_id").alias("id")).distinct(), folder, "target")
    docs = (docs.select("doc_id", F.col("text").cast("string")).join(small_side(ids), F.col("doc_id") == F.col("id"), "left")
            .select("text", F.col("id").isNotNull().alias("wanted")))
    with shuffles_removed(docs.sparkSession):
        words = stored(_word_counts(docs), folder, "words")
    known = words.where(F.col("background") >= LEAST_COUNT)
    sums = [F.sum("target"), F.sum("background"), F.count("*")]
    total = np.array([x or 0 for x in words.where("of != 0").agg(*sums).first()], float)
    inside = np.array([x or 0 for x in known.where("of != 0").agg(*sums).first()], float)
    whole = total[:2] + 0.5 * (inside[2] + 1)
    other = (total - inside)[:2] + 0.5
    sides = list(zip(("target", "background"), whole.tolist(), other.tolist()))

    def pair_part(side: str, all_words: float) -> Column:
        own = F.when(F.col(f"first_{side}") > 0, F.least(F.col(side) / F.col(f"first_{side}"), F.lit(1.0))).otherwise(0.0)
        return -F.log1p(own * (PAIR_WEIGHT / (1 - PAIR_WEIGHT) * all_words) / (F.col(f"second_{side}") + 0.5))

    of_words = known.where("of != 0").select("of", F.col("background").alias("count"), *[
        (-F.log((F.col(side) + 0.5) / rest)).alias(f"{side}_part") for side, _, rest in sides])
    known_words = [small_side(known.select(F.col("of").alias(place), *[F.col(side).alias(f"{place}_{side}") for side, _, _ in sides]))
                   for place in ("second", "first")]
    turned = F.shiftleft("second", 1).bitwiseOR(F.shiftrightunsigned("second", 63))
    parts = _PASSES * max(_LEAST_PARTS, int(total[1]) // _HELD_TERMS)
    terms = of_words
    for share in range(_PASSES):
        with shuffles_removed(docs.sparkSession):
            pairs = _pair_counts(docs, share, parts)
            for place, counts in zip(("second", "first"), known_words):
                pairs = pairs.join(counts, place)
            terms = terms.unionByName(stored(
                pairs.select(F.col("first").bitwiseXOR(turned).alias("of"), F.col("background").alias("count"), *[
                    pair_part(side, all_words).alias(f"{side}_part") for side, all_words, _ in sides]), folder, f"pairs-{share}"))
    common = terms.where(F.col("count") >= max(LEAST_COUNT, COMMON_SHARE * float(total[1]))).toArrow()
    keys = common.column("of").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    parts = np.stack([common.column(f"{side}_part").to_numpy()[order] for side, _, _ in sides])
    return Models(terms, keys[order], np.concatenate([parts, np.zeros((2, 1))], axis=1), -np.log((1 - PAIR_WEIGHT) * other / whole))


def score(docs: DataFrame, models: Models) -> DataFrame:
    """Score every document (doc_id, text): doc_id, n_tokens, target_loss, background_loss and score, their difference.

    Losses are means per word in nats.  Texts without words, null ones among
    them, have no losses and no score (null).
    """
    common, common_parts, other = models.common, models.common_parts, models.other
    # A task holds the terms of one part at a time, so parts grow with the models, but tasks only with the cluster.
    tasks = max(_LOOKUP_TASKS, docs.sparkSession.sparkContext.defaultParallelism)
    parts = max(8 * tasks, models.terms.count() // _HELD_TERMS)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    own_type = f"own struct<doc_id: {id_type}, n_tokens: long, target: double, background: double>"
    packed = ["part", "n", "of", "x", "y"]

    def rows_of(arrays: Iterator[tuple], own_type: pa.DataType) -> pa.RecordBatch:
        columns = list(zip(*arrays)) or [()] * len(packed)
        kinds = [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]
        n = len(columns[0])
        columns = [pa.array(x, kind) for x, kind in zip([*columns, *[[None] * n] * (len(packed) - len(columns))], kinds)]
        return pa.RecordBatch.from_arrays([*columns, pa.nulls(n, pa.int64()), pa.nulls(n, own_type)], [*packed, "row", "own"])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row for each document with its own sums; of all terms that aren't common, hashes and documents in packed arrays."""
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            for part in slices(batch):
                words = find_words(*utf8(part.column("text")), lower=True)
                row = np.r_[words.row, words.row]
                terms = np.r_[words.hash, _pair_hash(_words_before(words), words.hash)]
                at = np.searchsorted(common, terms)
                if len(common):
                    at[common[np.minimum(at, len(common) - 1)] != terms] = len(common)
                sums = [np.bincount(row, x[at], part.num_rows) + words.count * rest for x, rest in zip(common_parts, other)]
                key = part.column("row").to_numpy()
                own = pa.StructArray.from_arrays([part.column("doc_id"), pa.array(words.count), *map(pa.array, sums)],
                                                 ["doc_id", "n_tokens", "target", "background"])
                nothing = [pa.nulls(len(key), kind) for kind in (pa.int64(), pa.binary(), pa.binary(), pa.binary())]
                # Documents' own rows are spread over the parts as well.
                spread = pa.array(_part(mix(key.view(np.uint64) + np.uint64(1)), parts))
                yield pa.RecordBatch.from_arrays([spread, *nothing, pa.array(key), own], [*packed, "row", "own"])
                rare = at == len(common)
                held.append((terms[rare], key[row[rare]]))
                if sum(len(x[0]) for x in held) >= _HELD_TERMS:
                    yield rows_of(_in_parts(parts, *map(np.concatenate, zip(*held))), own.type)
                    held.clear()
        if held:
            yield rows_of(_in_parts(parts, *map(np.concatenate, zip(*held))), own.type)

    def pack_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def emit() -> pa.RecordBatch:
            table = pa.Table.from_batches(held)
            held.clear()
            of, *values = (table.column(x).to_numpy() for x in ("of", "target_part", "background_part"))
            columns = zip(*_in_parts(parts, of.view(np.uint64), *values))
            return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], packed)

        for batch in batches:
            held.append(batch)
            if sum(x.num_rows for x in held) >= _HELD_TERMS:
                yield emit()
        if sum(x.num_rows for x in held):
            yield emit()

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Sums of what a part's terms add to each document; in every part, the models' terms come before the documents'."""
        current, model, ready = None, [], None
        found: list[tuple[np.ndarray, ...]] = []

        def sum_up() -> None:
            key, *values = (np.concatenate(x) for x in zip(*found))
            key, index = np.unique(key, return_inverse=True)
            found[:] = [(key, *(np.bincount(index, x) for x in values))]

        def emit(own_type: pa.DataType) -> pa.RecordBatch:
            key, *values = found.pop()
            return pa.RecordBatch.from_arrays([pa.array(key), pa.nulls(len(key), own_type), *map(pa.array, values)],
                                              ["row", "own", "target", "background"])

        own_type = None
        for batch in batches:
            own_type = batch.schema.field("own").type
            own = batch.filter(batch.column("row").is_valid())
            zeros = pa.array(np.zeros(own.num_rows))
            yield pa.RecordBatch.from_arrays([own.column("row"), own.column("own"), zeros, zeros], ["row", "own", "target", "background"])
            arrays = batch.filter(batch.column("n").is_valid())
            for part, n, of, x, y in zip(*(arrays.column(name) for name in packed)):
                part, n, of, x, y = part.as_py(), n.as_py(), of.as_py(), x.as_py(), y.as_py()
                if part != current:
                    current, model, ready = part, [], None
                if y is not None:
                    model.append((_hashes(of, n), _unpack(x, n, np.float64), _unpack(y, n, np.float64)))
                    continue
                if not model:
                    continue
                if ready is None:
                    ready = [np.concatenate(column) for column in zip(*model)]
                    order = np.argsort(ready[0])
                    ready = [column[order] for column in ready]
                terms = _hashes(of, n)
                at = np.minimum(np.searchsorted(ready[0], terms), len(ready[0]) - 1)
                hit = ready[0][at] == terms
                if hit.any():
                    found.append((_unpack(x, n, np.int64)[hit], ready[1][at[hit]], ready[2][at[hit]]))
                if sum(len(x[0]) for x in found) >= _COUNT_TOKENS:
                    sum_up()
                    if len(found[0][0]) >= _HELD_TERMS:
                        yield emit(own_type)
        if found:
            sum_up()
            yield emit(own_type)

    arrays = "part long, n long, of binary, x binary, y binary"
    of_models = models.terms.select("of", "target_part", "background_part").mapInArrow(pack_terms, arrays)
    parts_found = (docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("text").cast("string"))
                   .mapInArrow(find, f"{arrays}, row long, {own_type}")
                   .unionByName(of_models, allowMissingColumns=True)
                   .repartition(tasks, "part").sortWithinPartitions("part", F.col("y").isNull())
                   .mapInArrow(look_up, f"row long, {own_type}, target double, background double"))
    sums = parts_found.groupBy("row").agg(F.first("own", ignorenulls=True).alias("own"), F.sum("target").alias("target"),
                                          F.sum("background").alias("background"))
    losses = [F.when(F.col("own.n_tokens") > 0, (F.col(f"own.{side}") + F.col(side)) / F.col("own.n_tokens")).alias(f"{side}_loss")
              for side in ("target", "background")]
    return (sums.select("own.doc_id", "own.n_tokens", *losses)
            .withColumn("score", F.col("target_loss") - F.col("background_loss")))
