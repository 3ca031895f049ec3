"""Audit how far the sources of a corpus differ in the words they use, language by language.

Every group, the texts of one language from one source, gives each term of the
language a smoothed share in billionths.  The divergence of a group from
another is the sum over all terms of (own share - other share) squared, over
the other share; all arithmetic is in whole numbers.

Most terms are absent from most groups.  So the sum is taken as if every term
were absent from both, and corrected for the terms that one of them has, and
again for those that both have.  Only the last kind needs pairs of groups: the
groups that have a term, each with its share, form a path, and the paths of
all terms, sorted, are a frequent-pattern tree.  Terms that begin alike share
nodes, and a node adds its correction with each ancestor once, times the
number of terms below it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.tables import stored
from marquee.llm.words import A_TO_Z_LOWER, NOT_LETTERS, find_words, mix, ranges, slices, utf8
from marquee.session import new_run_dir

# Documents of a language that a term must occur in.
LEAST_DOCUMENTS = 3
# Terms listed for each group.
TOP_TERMS = 200
WHOLE = 1_000_000_000
# Distinct terms by group that a task counts together before it hands the counts on.
_HELD = 1_000_000

_GROUP = np.uint64(0x9E3779B97F4A7C15)


def _term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences (n) of each term in each group, and documents that hold it (docs), in parts to be summed."""
    names = ["lang", "source", "term", "n", "docs"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes: dict[tuple[str, str], int] = {}
        held: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, pa.Array]] = []

        def merge() -> None:
            key, code, n, docs_with, terms = zip(*held)
            _, first, same = np.unique(np.concatenate(key), return_index=True, return_inverse=True)
            sums = [np.bincount(same, weights=np.concatenate(x)).astype(np.int64) for x in (n, docs_with)]
            held[:] = [(np.concatenate(key)[first], np.concatenate(code)[first], *sums, pa.concat_arrays(terms).take(pa.array(first)))]

        def emit() -> pa.RecordBatch:
            _, code, n, docs_with, terms = held.pop()
            groups = [pa.array([group[i] for group in codes], pa.string()).take(pa.array(code)) for i in (0, 1)]
            return pa.RecordBatch.from_arrays([*groups, terms, pa.array(n), pa.array(docs_with)], names)

        for batch in batches:
            for part in slices(batch):
                data, offsets = utf8(part.column("text"))
                words = find_words(data, offsets, NOT_LETTERS, lower=True)
                if not len(words.hash):
                    continue
                of_row = np.array([codes.setdefault(group, len(codes)) for group in zip(
                    part.column("lang").to_pylist(), part.column("source").to_pylist())])
                # Terms of each document, then of each group.
                row = words.row
                _, first, tf = np.unique(mix(words.hash + row.astype(np.uint64) * _GROUP), return_index=True, return_counts=True)
                code = of_row[row[first]]
                key, at, same = np.unique(mix(words.hash[first] + code.astype(np.uint64) * _GROUP), return_index=True, return_inverse=True)
                first, code = first[at], code[at]
                size = words.end[first] - words.start[first]
                text = A_TO_Z_LOWER[data[ranges(words.start[first], size)]]
                terms = pa.StringArray.from_buffers(len(first), pa.py_buffer(np.r_[0, np.cumsum(size)].astype(np.int32)), pa.py_buffer(text))
                held.append((key, code, np.bincount(same, weights=tf), np.bincount(same), terms))
                if sum(len(x[0]) for x in held) >= 2 * _HELD:
                    merge()
                    if len(held[0][0]) >= _HELD:
                        yield emit()
        if held:
            merge()
            yield emit()

    return docs.select("lang", "source", "text").mapInArrow(run, "lang string, source string, term string, n long, docs long")


def _share(count: Column, of_group: Column) -> Column:
    """Smoothed share of a term in billionths, for a language of ``n_terms`` terms; exact for counts of any size."""
    return 1 + F.call_function("div", (count + 1).cast("decimal(20,0)") * F.lit(WHOLE).cast("decimal(10,0)"),
                               (of_group + F.col("n_terms")).cast("decimal(20,0)"))


def _part(own: Column, other: Column) -> Column:
    """What a term adds to the divergence."""
    return F.call_function("div", (own - other) * (own - other), other)


def _pair_corrections(paths: DataFrame) -> DataFrame:
    """What terms that two groups share add to the divergence of each from the other, beyond what both have alone.

    ``paths`` (lang, path, terms) are sorted; every batch of them is a part of
    the tree.  A node is a step that differs from the row before it, or
    follows such a step.
    """
    def part(own: np.ndarray, other: np.ndarray) -> np.ndarray:
        return (own - other) ** 2 // other

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            path, terms = batch.column("path"), batch.column("terms").to_numpy()
            lang = np.unique(batch.column("lang").to_numpy(zero_copy_only=False), return_inverse=True)[1]
            steps = path.flatten()
            names = steps.field("source").dictionary_encode()
            source, share, absent = names.indices.to_numpy(), steps.field("share").to_numpy(), steps.field("absent").to_numpy()
            first = np.r_[0, np.cumsum(path.value_lengths().to_numpy())]
            depth = np.diff(first)
            langs, n_names = batch.column("lang"), len(names.dictionary)
            rows = np.arange(len(depth))
            new = np.r_[True, lang[1:] != lang[:-1]][:len(depth)]
            found: list[tuple[np.ndarray, np.ndarray]] = []
            for level in range(depth.max(initial=0)):
                # Rows this deep; one that ends earlier also parts those around it.
                deep = depth > level
                before = np.r_[0, rows[:-1]]
                at = first[:-1] + level
                own, last = at[deep], np.where(deep[before], at[before], 0)[deep]
                new[deep] |= ~deep[before][deep] | (source[own] != source[last]) | (share[own] != share[last])
                new |= ~deep
                heads = np.flatnonzero(new & deep)
                if not level or not len(heads):
                    continue
                below = np.add.reduceat(np.where(deep, terms, 0), heads)
                x, y = np.repeat(at[heads], level), ranges(first[heads], np.full(len(heads), level))
                times = np.repeat(below, level)
                for a, b in ((x, y), (y, x)):
                    value = (part(share[a], share[b]) - part(share[a], absent[b]) - part(absent[a], share[b]) + part(absent[a], absent[b]))
                    pair = (np.repeat(lang[heads], level) * n_names + source[a]) * n_names + source[b]
                    pair, same = np.unique(pair, return_inverse=True)
                    sums = np.zeros(len(pair), dtype=np.int64)
                    np.add.at(sums, same, value * times)
                    found.append((pair, sums))
            if found:
                pair, value = (np.concatenate(x) for x in zip(*found))
                row_of_lang = np.zeros(lang.max() + 1, dtype=np.int64)
                row_of_lang[lang] = rows
                yield pa.RecordBatch.from_arrays(
                    [langs.take(pa.array(row_of_lang[pair // n_names ** 2])), names.dictionary.take(pa.array(pair // n_names % n_names)),
                     names.dictionary.take(pa.array(pair % n_names)), pa.array(value)], ["lang", "source", "other", "value"])

    return paths.mapInArrow(run, "lang string, source string, other string, value long")


def source_divergence(docs: DataFrame, top_terms: int = TOP_TERMS) -> DataFrame:
    """Divergence of each source from every other of its language, and the terms it overuses most.

    ``docs`` has text, lang and source; null in any of them is empty text.
    Terms are runs of letters, with only A-Z lower-cased; those that occur in
    fewer than three documents of a language are left out there.  Returns
    lang, source, part, item, value and rank:

    - part ``pair``: item is another source of the language, value the
      divergence from it; all are ranked.
    - part ``term``: item is a term whose share here is above that in the whole
      language, value its part of the divergence from the language; the first
      ``top_terms`` are ranked.

    Equal values rank by item.  A language without terms has divergences of 0;
    a source alone in its language has no pairs.
    """
    folder = new_run_dir(docs.sparkSession, "divergence")
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    by_group = (_term_counts(docs).repartition("lang", "term").groupBy("lang", "term", "source")
                .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))
    of_term = by_group.groupBy("lang", "term").agg(
        F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"), F.sort_array(F.collect_list(F.struct("source", "n"))).alias("path"))
    kept = stored(of_term.where(F.col("docs") >= LEAST_DOCUMENTS).drop("docs"), folder, "terms")

    steps = kept.select("lang", "term", "lang_n", F.inline("path"))
    of_lang = kept.groupBy("lang").agg(F.count("*").alias("n_terms"), F.sum("lang_n").alias("lang_total"))
    groups = stored(docs.select("lang", "source").distinct()
                    .join(steps.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
                    .join(of_lang, "lang", "left").fillna(0, ["total", "n_terms", "lang_total"])
                    .withColumn("absent", F.when(F.col("n_terms") > 0, _share(F.lit(0), F.col("total")))), folder, "groups")
    shares = stored(steps.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", _share(F.col("n"), F.col("total")).alias("share"),
        _share(F.col("lang_n"), F.col("lang_total")).alias("lang_share"), "absent"), folder, "shares")

    # Sums stay below 2**63: shares of a group add up to a billion and one for each term, and none exceeds a billion and one.
    others = groups.select("lang", F.col("source").alias("other"), F.col("absent").alias("other_absent"))
    pairs = groups.join(others, "lang").where("source != other")
    both_absent = _part(F.col("absent"), F.col("other_absent"))
    base = pairs.select("lang", "source", "other", F.coalesce(F.col("n_terms") * both_absent, F.lit(0)).alias("value"))
    one_has = (shares.groupBy("lang", "source", "share", "absent").agg(F.count("*").alias("n")).join(others, "lang").where("source != other"))
    from_other = one_has.select("lang", "source", "other", (F.col("n") * (_part(F.col("share"), F.col("other_absent")) - both_absent)).alias("value"))
    to_other = one_has.select("lang", F.col("other").alias("source"), F.col("source").alias("other"), (F.col("n") * (
        _part(F.col("other_absent"), F.col("share")) - _part(F.col("other_absent"), F.col("absent")))).alias("value"))
    paths = (shares.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("source", "share", "absent"))).alias("path"))
             .where(F.size("path") > 1).groupBy("lang", "path").agg(F.count("*").alias("terms")))
    paths = stored(paths, folder, "paths").repartitionByRange("lang", "path").sortWithinPartitions("lang", "path")
    divergences = (base.unionByName(from_other).unionByName(to_other).unionByName(_pair_corrections(paths))
                   .groupBy("lang", "source", F.col("other").alias("item")).agg(F.sum("value").alias("value")))
    overused = shares.where("share > lang_share").select(
        "lang", "source", F.col("term").alias("item"), _part(F.col("share"), F.col("lang_share")).alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (divergences.select("*", F.lit("pair").alias("part"), rank).select(columns)
            .unionByName(overused.select("*", F.lit("term").alias("part"), rank).where(F.col("rank") <= top_terms).select(columns)))
