"""Mix sources to target weights by weighted sampling without replacement.

Every document draws an exponential key with its quality weight as the rate
(Efraimidis and Spirakis): sorted by key, the documents of a source form a
weighted random order.  A source whose target is at least its size is first
taken whole as often as it fits; the rest of the target is filled in key order.

Keys are cut into many ranges, so no task sorts a whole source: word counts
per range show in which range a source's target ends, and only the documents
of that range are ordered.  Everything is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.tables import small_side, stored
from marquee.session import new_run_dir

WORD = r"[^\x20\x09-\x0D]+"

# Weights of the sources in their order, repeating.
SOURCE_WEIGHTS = (5, 2, 1)
# All targets together in percent of all sizes; the most that a source gives in multiples of its size.
TOTAL_PERCENT = 150
MOST_EPOCHS = 2

RANGES = 4096
_SEED = 20240611


def word_count(text: Column) -> Column:
    """Words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def quality_weight(text: Column) -> Column:
    """1 for plain prose, down to 0.1 the more of the text is markup symbols."""
    symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>{}", ""))
    return F.coalesce(F.greatest(F.lit(0.1), 1 - 5 * symbols / F.greatest(F.length(text), F.lit(1))), F.lit(1.0))


def sampling_key(weight: Column) -> Column:
    """Exponential with rate ``weight``, drawn from the document's id and text; small keys come first."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    bits = F.shiftrightunsigned(F.xxhash64(F.lit(_SEED), F.col("doc_id").cast("string"), text), 11)
    return -F.log((bits + 0.5) / float(1 << 53)) / weight


def source_targets(sizes: DataFrame) -> DataFrame:
    """Add ``target`` to a table of sources (source, source_size), one row for each.

    Sources are weighted in their order by code point, null last.  No target
    exceeds MOST_EPOCHS times the source's size; what is above is shared among
    the others by weight, until none is above.  That leaves the sources with
    the least room for their weight at their limits, so they are found in that
    order with running sums.
    """
    weights = F.array(*map(F.lit, SOURCE_WEIGHTS))
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    most, everything = F.col("most"), Window.partitionBy()
    by_room = Window.orderBy(most / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    after = by_room.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = TOTAL_PERCENT / 100 * F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    return (sizes
            .withColumn("weight", F.element_at(weights, F.pmod(F.row_number().over(by_name) - 1, len(SOURCE_WEIGHTS)) + 1))
            .withColumn("most", (MOST_EPOCHS * F.col("source_size")).cast("double"))
            .withColumn("share", left / F.sum("weight").over(after))
            .withColumn("free", F.col("share") * F.col("weight") < most)
            .withColumn("level", F.min(F.when(F.col("free"), F.struct(most / F.col("weight"), "share"))).over(everything))
            .withColumn("target", F.when(F.col("free"), F.col("level.share") * F.col("weight")).otherwise(most))
            .select("source", "source_size", "target"))


def _cuts(sized: DataFrame, targets: DataFrame, folder: str) -> DataFrame:
    """Where each source's last, partial epoch ends: its key, and the words taken from documents with that key.

    ``sized`` has source, key and size; the result has one row per source.
    """
    place = F.floor(F.exp(-F.col("key")) * RANGES)        # few documents per range, whatever the weights
    ranged = sized.withColumn("place", -place)
    running = Window.partitionBy("source").orderBy("place")
    whole = F.floor(F.col("target") / F.greatest("source_size", F.lit(1))).cast("long")
    rest = F.round(F.col("target") - whole * F.col("source_size")).cast("long")
    targets = targets.select("source", "source_size", "target", whole.alias("epochs"), rest.alias("rest"))
    ends = (ranged.groupBy("source", "place").agg(F.sum("size").alias("words"))
            .withColumn("upto", F.sum("words").over(running))
            .join(targets.select(F.col("source").alias("s"), "rest"), F.col("source").eqNullSafe(F.col("s")))
            .where("upto - words < rest and rest <= upto")
            .select("s", F.col("place").alias("p"), (F.col("rest") - F.col("upto") + F.col("words")).alias("room")))
    in_order = Window.partitionBy("source").orderBy("key")
    last = (ranged.join(small_side(stored(ends, folder, "ends")), F.col("source").eqNullSafe(F.col("s")) & (F.col("place") == F.col("p")))
            .groupBy("source", "key").agg(F.sum("size").alias("words"), F.count("*").alias("copies"), F.first("room").alias("room"))
            .withColumn("upto", F.sum("words").over(in_order))
            .where("upto - words < room and room <= upto")
            .select(F.col("source").alias("s"), F.col("key").alias("cut"),
                    F.floor((F.col("room") - F.col("upto") + F.col("words")) / F.col("copies")).alias("part")))
    return targets.join(last, F.col("source").eqNullSafe(F.col("s")), "left").drop("s", "rest")


def _taken(df: DataFrame, cuts: DataFrame) -> DataFrame:
    """Add the source's columns, and ``part_taken``: the words taken in the partial epoch (null: the whole document)."""
    cuts = cuts.withColumnRenamed("source", "s")
    part = F.when(F.col("key") < F.col("cut"), F.lit(None)).when(F.col("key") == F.col("cut"), F.col("part")).otherwise(0)
    return df.join(small_side(cuts), F.col("source").eqNullSafe(F.col("s"))).drop("s").withColumn("part_taken", part)


def _sized(docs: DataFrame) -> DataFrame:
    text = F.col("text").cast("string")
    return docs.select("doc_id", F.col("source").cast("string").alias("source"), word_count(text).alias("size"),
                       sampling_key(quality_weight(text)).alias("key"))


def _planned(docs: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Source, size and key of every document, and where each source's taking ends; both stored."""
    sized = stored(_sized(docs), folder, "sized")
    targets = stored(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size"))), folder, "targets")
    return sized, stored(_cuts(sized, targets, folder), folder, "cuts")


def mix(docs: DataFrame) -> DataFrame:
    """How many words the mix takes of each document (doc_id, source, text).

    Returns doc_id, source, size, source_size, target (that of the source) and
    taken, repeats counted.  One document per source may be taken in part, so
    each source gives its target to the word.  Rows that are equal in id, text
    and source share a partial take evenly, rounded down.  Empty and null texts
    have size 0 and give nothing.
    """
    folder = new_run_dir(docs.sparkSession, "mixing")
    sized, cuts = _planned(docs, folder)
    return _taken(sized, cuts).select(
        "doc_id", "source", "size", "source_size", "target",
        (F.col("epochs") * F.col("size") + F.coalesce("part_taken", "size")).alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document's row as often as it is taken, all columns kept.

    The one document per source that is taken in part ends after its last
    taken word; if there is a column n_chars, it follows the text.
    """
    _, cuts = _planned(docs, new_run_dir(docs.sparkSession, "mixing"))
    columns = docs.columns
    text = F.col("text").cast("string")
    row = F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row")
    taken = _taken(docs.select(row, F.col("source").cast("string").alias("source"),
                               sampling_key(quality_weight(text)).alias("key")), cuts)
    partial = F.coalesce(F.col("part_taken") > 0, F.lit(False))
    copies = F.col("epochs") + F.when(F.col("part_taken").isNull(), 1).when(partial, 1).otherwise(0)
    repeated = taken.where(copies > 0).select(
        "row", "part_taken", F.posexplode(F.sequence(F.lit(1), copies.cast("int"))).alias("copy", "_"), "epochs")
    begun = F.concat_ws("", F.slice(F.regexp_extract_all(F.col("row.text"), F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0)),
                                    1, F.col("part_taken").cast("int")))
    cut = (F.col("copy") == F.col("epochs")) & partial
    kept_text = F.when(cut, begun).otherwise(F.col("row.text"))
    changed = {"text": kept_text, "n_chars": F.when(cut, F.length(begun)).otherwise(F.col("row.n_chars"))
               if "n_chars" in columns else None}
    return repeated.select(*[changed[c].cast(docs.schema[c].dataType).alias(c) if c in changed else F.col(f"row.`{c}`").alias(c)
                             for c in columns])
