"""Each operator applied to a whole corpus folder with production settings.

A corpus folder holds the Parquet tables documents (doc_id, text, lang,
source, n_chars), labels (doc_id, quality, toxic), embeddings (vec_id,
embedding), pages (page_id, url, html) and benchmark (item_id, text).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm import (divergence, language_model, main_text, mixing, neighbours, packing, repetition, search,
                         token_counts, token_files, toxicity, warc)
from marquee.llm.tables import corpus_table
from marquee.session import new_run_dir

TOKENIZER = "word_bpe_49k.json"
BYTE_RANKS = "byte_bpe_50k.tiktoken"


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> F.Column:
    """A fifth of all documents, by id, whose labels nothing is learnt from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def toxicity_field(spark: SparkSession, corpus_dir: str, docs: DataFrame | None = None) -> toxicity.Field | None:
    """The toxicity model learnt from the labelled documents that aren't held out."""
    labels = corpus_table(spark, corpus_dir, "labels").where(~held_out())
    return toxicity.train(docs or corpus_table(spark, corpus_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Probability of being toxic for every document, with the offending spans."""
    docs = corpus_table(spark, corpus_dir, "documents")
    scored = toxicity.score(docs, toxicity_field(spark, corpus_dir))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted", "spans")


def quality_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    columns = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
               "n_passage_words", "longest_passage"]
    return repetition.quality_verdicts(corpus_table(spark, corpus_dir, "documents")).select(columns)


def packed_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Where every token of the corpus lies in training sequences of 4096."""
    return packing.packed_pieces(corpus_table(spark, corpus_dir, "documents"), tokenizer_file(TOKENIZER))


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """How many words of every document go into the mix of sources."""
    return mixing.mix(corpus_table(spark, corpus_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def target_likeness(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """How much every document reads like those labelled as good, by cross-entropy difference."""
    docs, labels = corpus_table(spark, corpus_dir, "documents"), corpus_table(spark, corpus_dir, "labels")
    return language_model.score(docs, language_model.train(docs, labels.where("quality = 1").select("doc_id")))


def section_token_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Tokens of every line of every document."""
    return token_counts.section_tokens(corpus_table(spark, corpus_dir, "documents"), tokenizer_file(BYTE_RANKS))


def nearest_vectors(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one; the search is exact."""
    vectors = corpus_table(spark, corpus_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return neighbours.nearest(vectors, vectors.where("id % 50 = 0"), neighbours=5, factor=1.0)


def page_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Main text of every web page."""
    return main_text.main_texts(corpus_table(spark, corpus_dir, "pages"))


def page_archive(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Every web page archived as a WARC record and read back."""
    return warc.archived_pages(corpus_table(spark, corpus_dir, "pages"))


def source_divergence(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and which words each overuses."""
    return divergence.source_divergence(corpus_table(spark, corpus_dir, "documents"))


def benchmark_matches(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return search.search(corpus_table(spark, corpus_dir, "documents"), corpus_table(spark, corpus_dir, "benchmark"))


def token_archive(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Token ids of every document written to binary files; what reading them back gives."""
    path = f"{new_run_dir(spark, 'token-archive')}/archive"
    token_files.write_token_files(corpus_table(spark, corpus_dir, "documents"), tokenizer_file(TOKENIZER), path)
    return token_files.read_token_files(spark, path, with_ids=False)
