"""Corpus jobs over a folder of tables, with production parameters.

Each takes (spark, folder) and reads ``<folder>/<table>.parquet`` in full.
Those that need a tokenizer take its file from the folder that the
environment variable TOKENIZER_DIR names, unless they are given another.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolake.llm import (
    centroids, embeddings, language_model, mixing, near_duplicates, packing, perplexity, quality, sharding, spans, tokens,
)
from thermolake.sources.tables import read_table

#: Documents scoring at least this are of good quality.
GOOD = 0.7


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents")


def word_tokenizer() -> str:
    """File of the word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _fold(folds: int) -> Column:
    """Fold of a document, from its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def score_quality(spark: SparkSession, docs: DataFrame, folder: str) -> Column:
    """Quality of the texts in ``docs``, learned from the labelled documents outside fold 2 of 4."""
    labels = read_table(spark, folder, "labels").filter(_fold(4) != 2)
    return quality.score(docs, quality.fit(documents(spark, folder), labels))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality; a quarter of the ids is held out from training."""
    docs = documents(spark, folder)
    scored = docs.select("doc_id", (_fold(4) == 2).alias("held_out"), score_quality(spark, docs, folder).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= GOOD).cast("int"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of one and a half times the corpus takes from every document, sources weighing 3, 1, 2 in turn."""
    return mixing.mix(documents(spark, folder)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken")
    )


def token_counts(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Count every document's tokens and mark those that exceed a 2,048-token context."""
    docs = documents(spark, folder)
    counted = docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        tokens.token_counter(docs, tokenizer_file or word_tokenizer()).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)


def packed_sequences(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """Pack all documents into 4,096-token sequences and give each piece's place and checksum."""
    pieces = packing.pack(documents(spark, folder), tokenizer_file or word_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("tokens").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents to 8 shards by id, and show where each would go with a ninth shard."""
    text = F.coalesce("text", F.lit(""))
    facts = documents(spark, folder).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return sharding.assign(facts, shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot",
        sharding.shard_of(F.col("doc_id"), 9).alias("grown_shard"),
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without passages that an earlier document or part of it holds."""
    return spans.remove_repeats(documents(spark, folder)).select("doc_id", "text", "removed_sentences")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents that share at least 75% of their five-word shingles; one document of each group is kept."""
    return near_duplicates.near_duplicates(documents(spark, folder))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document by a language model learned from the documents outside fold 2 of 7."""
    held_out = _fold(7) == 2
    docs = documents(spark, folder).select("doc_id", "text", held_out.alias("held_out"))
    scores = language_model.score(docs, ~F.col("held_out"))
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Link embeddings of equal labels with a cosine of at least 0.98; one of each group is kept."""
    return embeddings.near_duplicates(read_table(spark, folder, "embeddings"))


def perplexity_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measure every document's text and keep those whose perplexity is usual for their language."""
    return perplexity.judge(documents(spark, folder))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster all embeddings around 16 centroids in three rounds, with a checksum of each final centroid."""
    clusters = centroids.cluster(read_table(spark, folder, "embeddings"))
    checksum = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return clusters.withColumn("centroid_sha256", checksum).drop("centroid")
