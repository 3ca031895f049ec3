"""Toxic spans tagged by a linear-chain conditional random field.

Documents are labelled as a whole, so training first labels tokens: a word or
a word beginning that occurs in many different places of toxic documents and
almost never elsewhere marks its tokens as toxic.  The field is fitted to these
labelled tokens.  For every text, forward-backward gives each token's marginal
probability of being toxic; these make the document's score and its offending
spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.tables import rows_where, small_side, stored
from marquee.llm.words import Words, characters_before, find_words, mix, slices, utf8
from marquee.session import new_run_dir

# The labelled sample that the model is fitted on: so many documents of either label, so many bytes of text.
SAMPLE_DOCS = 3000
SAMPLE_BYTES = 12 << 20
# A longer text adds so many windows of so many characters, evenly spaced, so that the sample always has many documents.
TEXT_WINDOWS, WINDOW_CHARS = 16, 2000

# A token has one feature for its whole word and one for each of these numbers of leading bytes.
PREFIXES = (4, 5, 6)
_SLOT_BITS = 22

# Tokens count as toxic if this share of the different continuations of their word, or of its beginning,
# lies in toxic documents, and if chance would put that many there with a probability below exp(-EVIDENCE).
TOXIC_SHARE = 0.9
EVIDENCE = 16

# The field is fitted on sequences of so many tokens: this many with toxic tokens and twice as many without.
_WINDOW = 24
_SEQUENCES = 3000
_EPOCHS = 40
_BLOCK = 64

_LETTERS = np.zeros(256, dtype=bool)
_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


@dataclass
class Field:
    """The fitted field: feature weights and bias of state toxic, log transition weights, calibration of the score."""

    weights: np.ndarray
    bias: float
    moves: np.ndarray
    calibration: np.ndarray


def _tokens(column: pa.Array) -> tuple[Words, np.ndarray, np.ndarray]:
    data, offsets = utf8(column)
    words = find_words(data, offsets, breaks=~_LETTERS, lower=True)
    keys = [words.hash, *(words.prefixes(n) * np.uint64(2 * n + 1) for n in PREFIXES)]
    return words, np.stack([mix(k) >> np.uint64(64 - _SLOT_BITS) for k in keys], axis=1).astype(np.int32), data


def _after_each(step: np.ndarray) -> np.ndarray:
    """State weights after every step of a chain, as the share of state 1.

    ``step`` is (2, 2, n): the factor from state i to state j at each step.
    Blocks of steps are first multiplied into one step each, so the work in
    sequence is a small part of the chain; the result is that of one pass.
    """
    n = step.shape[2]
    if n <= _BLOCK:
        shares, off, on = np.empty(n), 0.5, 0.5
        for k, (a, b, c, d) in enumerate(step.reshape(4, n).T.tolist()):
            off, on = off * a + on * c, off * b + on * d
            total = off + on
            off, on = off / total, on / total
            shares[k] = on
        return shares
    blocks = -(-n // _BLOCK)
    padded = np.concatenate([step, np.repeat(np.eye(2)[:, :, None], blocks * _BLOCK - n, axis=2)], axis=2)
    padded = np.ascontiguousarray(padded.reshape(2, 2, blocks, _BLOCK).transpose(3, 0, 1, 2))
    whole = padded[0].copy()
    for k in range(1, _BLOCK):
        whole = whole[:, 0, None] * padded[k][0] + whole[:, 1, None] * padded[k][1]
        whole /= whole.sum(axis=(0, 1))
    before = np.concatenate([[0.5], _after_each(whole)[:-1]])
    off, on = 1 - before, before
    shares = np.empty((_BLOCK, blocks))
    for k in range(_BLOCK):
        off, on = off * padded[k][0, 0] + on * padded[k][1, 0], off * padded[k][0, 1] + on * padded[k][1, 1]
        total = off + on
        off, on = off / total, on / total
        shares[k] = on
    return shares.T.reshape(-1)[:n]


def _both_ways(energy: np.ndarray, opens: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Share of state toxic at each token, in the weights of all up to it and in those of what follows it."""
    if not len(energy):
        return np.zeros(0), np.zeros(0)
    weight = np.exp(np.clip(energy, -30, 30))
    step = np.repeat(np.exp(moves)[:, :, None], len(energy), axis=2)
    step[:, :, opens] = 1.0                      # nothing passes from one chain to the next
    forward = step.copy()
    forward[:, 1] *= weight
    ahead = _after_each(forward)
    # Backward: the weight of what follows a token, by its state.
    backward = step[:, :, 1:].copy()
    backward[:, 1] *= weight[1:]
    behind = np.full(len(energy), 0.5)
    if len(energy) > 1:
        behind[:-1] = _after_each(backward.transpose(1, 0, 2)[:, :, ::-1])[::-1]
    return ahead, behind


def _joined(ahead: np.ndarray, behind: np.ndarray) -> np.ndarray:
    toxic = ahead * behind
    return toxic / (toxic + (1 - ahead) * (1 - behind))


def marginals(energy: np.ndarray, opens: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Probability of state toxic at each token, by forward-backward over chains laid end to end.

    ``energy`` is the log weight of state toxic at each token, ``opens`` marks
    the first token of each chain, ``moves`` holds the log transition weights.
    """
    return _joined(*_both_ways(energy, opens, moves))


def expectations(energy: np.ndarray, opens: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ``marginals``, and the expected number of steps from state i to state j within chains, as (2, 2)."""
    ahead, behind = _both_ways(energy, opens, moves)
    weight = np.exp(np.clip(energy[1:], -30, 30))
    before = np.stack([1 - ahead[:-1], ahead[:-1]])
    after = np.stack([1 - behind[1:], behind[1:] * weight])
    both = before[:, None] * np.exp(moves)[:, :, None] * after[None]
    return _joined(ahead, behind), (both / both.sum(axis=(0, 1)))[:, :, ~opens[1:]].sum(axis=2)


def _evidence(p: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per document: a constant, the largest marginal, and the expected number of toxic tokens (damped)."""
    rows = np.repeat(np.arange(len(first) - 1), np.diff(first))
    most = np.zeros(len(first) - 1)
    np.maximum.at(most, rows, p)
    count = np.bincount(rows, weights=np.where(p >= 0.1, p, 0), minlength=len(first) - 1)
    return np.stack([np.ones(len(most)), most, np.log1p(count)], axis=1)


def _label_tokens(hashes: np.ndarray, slots: np.ndarray, of_toxic: np.ndarray) -> np.ndarray:
    """Whether each training token is toxic; ``of_toxic`` tells whether its document is labelled so.

    A feature counts once for each word that follows it, so a passage copied
    into many documents is one piece of evidence and not many.
    """
    following = np.r_[hashes[1:], np.uint64(0)]
    marked = np.zeros(len(hashes), dtype=bool)
    for column in slots.T:
        place, one = np.unique(mix(following + column.astype(np.uint64)) << np.uint64(1) | of_toxic.astype(np.uint64),
                               return_index=True)
        everywhere = np.bincount(column[one], minlength=1 << _SLOT_BITS)
        there = np.bincount(column[one], weights=place & np.uint64(1), minlength=1 << _SLOT_BITS)
        by_chance = np.log(max(1, len(place)) / max(1.0, there.sum()))
        marked |= of_toxic & ((there * by_chance >= EVIDENCE) & (there >= TOXIC_SHARE * everywhere))[column]
    return marked


def fit(texts: pa.Array, toxic: np.ndarray) -> Field | None:
    """Fit the field to labelled texts; None if no token can be told to be toxic."""
    if not len(toxic):
        return None
    found = []
    for part in slices(pa.record_batch([texts], ["text"])):
        words, own, _ = _tokens(part.column(0))
        found.append((words.hash, own, words.count))
    hashes, slots, counts = (np.concatenate(x) for x in zip(*found))
    first = np.concatenate([[0], np.cumsum(counts)])
    del found, counts
    marked = _label_tokens(hashes, slots, np.repeat(toxic, np.diff(first)))
    if not marked.any():
        return None
    # Sequences of either kind are drawn evenly over the sample.
    n = len(marked) // _WINDOW
    if n == 0:
        return None
    features = slots[:n * _WINDOW].reshape(n, _WINDOW, -1)
    labels = marked[:n * _WINDOW].reshape(n, _WINDOW)
    hot = labels.any(axis=1)
    chosen = np.concatenate([own[np.linspace(0, len(own) - 1, min(len(own), most)).astype(int)]
                             for own, most in ((np.flatnonzero(hot), _SEQUENCES), (np.flatnonzero(~hot), 2 * _SEQUENCES))])
    features, labels = features[chosen], labels[chosen].astype(float).reshape(-1)
    used, index = np.unique(features.reshape(-1), return_inverse=True)
    index = index.reshape(-1, slots.shape[1])
    opens = np.arange(len(labels)) % _WINDOW == 0
    inner = ~opens[1:]
    pairs = np.array([[((labels[:-1] == i) & (labels[1:] == j) & inner).sum() for j in (0, 1)] for i in (0, 1)])
    # Gradient steps of adaptive size on the penalised log likelihood.
    weights, other = np.zeros(len(used)), np.array([-2.0, 0, 0, 0, 0])
    speed, speed_other = np.full(len(used), 1e-6), np.full(5, 1e-6)
    for _ in range(_EPOCHS):
        energy, moves = weights[index].sum(axis=1) + other[0], other[1:].reshape(2, 2)
        p, steps = expectations(energy, opens, moves)
        error = labels - p
        slope = np.bincount(index.reshape(-1), np.repeat(error, slots.shape[1]), minlength=len(used)) - 0.05 * weights
        slope_other = np.r_[error.sum(), (pairs - steps).reshape(-1)] - 0.05 * other
        speed += slope ** 2
        speed_other += slope_other ** 2
        weights += 0.5 * slope / np.sqrt(speed)
        other += 0.2 * slope_other / np.sqrt(speed_other)
    table = np.zeros(1 << _SLOT_BITS, dtype=np.float32)
    table[used] = weights
    field = Field(table, float(other[0]), other[1:].reshape(2, 2), np.zeros(3))
    # Calibrate the score on the documents' own labels (penalised logistic regression by Newton's method).
    cuts = [*range(0, len(toxic), 500), len(toxic)]
    x = np.concatenate([_evidence(_toxic_tokens(field, first[i:j + 1] - first[i], slots[first[i]:first[j]]),
                                  first[i:j + 1] - first[i]) for i, j in zip(cuts, cuts[1:])])
    y = toxic.astype(float)
    for _ in range(25):
        q = 1 / (1 + np.exp(-np.clip(x @ field.calibration, -30, 30)))
        bend = (x * (q * (1 - q))[:, None]).T @ x + 0.1 * np.eye(3)
        field.calibration = field.calibration + np.linalg.solve(bend, x.T @ (y - q) - 0.1 * field.calibration)
    return field


def _toxic_tokens(field: Field, first: np.ndarray, slots: np.ndarray) -> np.ndarray:
    opens = np.zeros(len(slots), dtype=bool)
    opens[first[:-1][np.diff(first) > 0]] = True
    energy = np.full(len(slots), field.bias)
    for column in slots.T:
        energy += field.weights[column]
    return marginals(energy, opens, field.moves)


def _runs(toxic: np.ndarray, words: Words, data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Runs of toxic tokens of each document as (start, end) in code points of its text."""
    row = words.row
    begins = toxic & ~np.r_[False, toxic[:-1] & (row[1:] == row[:-1])] if len(toxic) else toxic
    ends = toxic & ~np.r_[toxic[1:] & (row[1:] == row[:-1]), False] if len(toxic) else toxic
    before = characters_before(data)
    base = before[offsets[row[begins]]]
    spans = pa.StructArray.from_arrays([pa.array(before[words.start[begins]] - base),
                                        pa.array(before[words.end[ends]] - base)], ["start", "end"])
    bounds = np.searchsorted(np.flatnonzero(begins), words.first)
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), spans)


def tagged(column: pa.Array, field: Field | None) -> tuple[np.ndarray, pa.Array]:
    """Score and offending spans of each text of a slice."""
    if field is None:
        return np.zeros(len(column)), pa.array([[]] * len(column), _SPANS)
    words, slots, data = _tokens(column)
    p = _toxic_tokens(field, words.first, slots)
    score = 1 / (1 + np.exp(-np.clip(_evidence(p, words.first) @ field.calibration, -30, 30)))
    return score, _runs(p >= 0.5, words, data, utf8(column)[1])


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def training_sample(docs: DataFrame, labels: DataFrame, folder: str) -> DataFrame:
    """At most SAMPLE_DOCS documents of either label and SAMPLE_BYTES of text, as (text, toxic).

    Documents are taken in the order of a hash of their ids, long texts in
    windows.  A document labelled both ways is left out.
    """
    order = F.xxhash64("doc_id")
    known = (labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id")
             .agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most")).where("toxic = most").drop("most"))
    chosen = [known.where(F.col("toxic") == value).orderBy(order, "doc_id").limit(SAMPLE_DOCS) for value in (0, 1)]
    chosen = stored(chosen[0].unionByName(chosen[1]), folder, "chosen")
    texts = docs.select("doc_id", F.col("text").cast("string")).join(small_side(chosen), "doc_id")
    step = (F.char_length("text") - WINDOW_CHARS) / (TEXT_WINDOWS - 1)
    windows = [F.col("text").substr((step * i).cast("int") + 1, F.lit(WINDOW_CHARS)) for i in range(TEXT_WINDOWS)]
    long = F.char_length("text") > TEXT_WINDOWS * WINDOW_CHARS
    texts = texts.withColumn("text", F.when(long, F.concat_ws("\n", *windows)).otherwise(F.col("text")))
    so_far = F.sum(F.octet_length("text")).over(Window.orderBy(order, "doc_id", "text"))
    return (stored(texts.where("text is not null"), folder, "sample").withColumn("so_far", so_far)
            .where(F.col("so_far") <= SAMPLE_BYTES).orderBy(order, "doc_id", "text").select("text", "toxic"))


def train(docs: DataFrame, labels: DataFrame) -> Field | None:
    """Fit the field on a bounded sample of labelled documents (doc_id, text) and labels (doc_id, toxic)."""
    sample = training_sample(docs, labels, new_run_dir(docs.sparkSession, "toxicity")).toArrow().combine_chunks()
    texts = sample.column("text").combine_chunks() if sample.num_rows else pa.array([], pa.string())
    return fit(texts, sample.column("toxic").to_numpy() == 1)


def score(docs: DataFrame, field: Field | None) -> DataFrame:
    """Score every document (doc_id, text); returns doc_id, score, predicted and spans.

    ``score`` is the probability from 0 to 1 that the document is toxic,
    ``predicted`` is 1 from 0.5 on, and ``spans`` lists the offending passages
    as (start, end) in code points.  Texts without letters, null ones among
    them, get the score of a text with nothing toxic in it.  Without a fitted
    field every score is 0.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found, spans = tagged(part.column("text"), field)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(found), pa.array((found >= 0.5).astype(np.int32)), spans],
                    ["doc_id", "score", "predicted", "spans"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        scored, f"doc_id {id_type}, score double, predicted int, spans array<struct<start: long, end: long>>")


def clean_documents(docs: DataFrame, field: Field | None) -> DataFrame:
    """The documents that aren't predicted to be toxic, with all their columns."""
    return rows_where(docs, lambda part: tagged(part.column("text"), field)[0] < 0.5)
