"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept, written to and read
from the run's shared folder, so a lost executor never repeats earlier stages.
Toxic and low-quality documents go, one document of each group of
near-duplicates stays, sources are mixed to their target weights, and the mix
is packed into sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import mixing, near_duplicates, packing, queries, repetition, toxicity
from marquee.llm.tables import corpus_table, small_side, stored
from marquee.session import new_run_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    return toxicity.clean_documents(docs, queries.toxicity_field(spark, corpus_dir, docs))


def drop_low_quality(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    return repetition.good_documents(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """One row of each group stays, that with the smallest doc_id; rows count by themselves, whatever their doc_id."""
    folder = new_run_dir(spark, "near-duplicates")
    rows = stored(docs.select(F.monotonically_increasing_id().alias("_row"), F.struct("*").alias("doc")), folder, "rows")
    groups = near_duplicates.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "doc.text"))
    groups = stored(groups.select(F.col("doc_id").alias("_row"), "component_id"), folder, "groups")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_row"))
    kept = (groups.join(rows.select("_row", "doc.doc_id"), "_row").groupBy(F.coalesce("component_id", "_row").alias("group"))
            .agg(first.alias("first")).select("first._row"))
    copies = stored(groups.select("_row").join(kept, "_row", "left_anti"), folder, "copies")
    return rows.join(small_side(copies), "_row", "left_anti").select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    return mixing.mixed_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    return packing.packed_pieces(docs, queries.tokenizer_file(queries.TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Apply all stages to the documents of a corpus folder; returns the packed pieces.

    Documents with a null or empty text have no words, so the quality rules
    drop them; texts of any length are judged and packed whole.  Further
    columns are carried along up to packing.
    """
    docs, folder = corpus_table(spark, corpus_dir, "documents"), new_run_dir(spark, "corpus")
    for at, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, corpus_dir), folder, f"stage-{at + 1}")
    return docs
