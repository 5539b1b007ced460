"""Turn raw documents into packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, sf_dir), works
on all rows of ``docs`` and returns the table for the next step; all but the
last return the columns of the documents table. ``run`` applies them, saving
each step's result as Parquet in the session's shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermolake.llm import mixing, near_duplicates, packing, spans
from thermolake.llm.queries import GOOD, documents, score_quality, word_tokenizer
from thermolake.llm.tables import save, sized

def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return docs.filter(score_quality(spark, docs, sf_dir) >= GOOD)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    dropped = save(near_duplicates.near_duplicates(docs).filter("not kept").select("doc_id"), "dropped")
    return docs.join(sized(dropped), "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that earlier documents hold; documents of which nothing is left go."""
    rest = F.struct(*[c for c in docs.columns if c not in ("doc_id", "text")]).alias("rest")
    cleaned = spans.remove_repeats(docs.select("doc_id", "text", rest))
    left = cleaned.filter((F.col("removed_sentences") == 0) | (F.trim("text") != ""))
    changed = F.when(F.col("removed_sentences") > 0, F.char_length("text").cast("long")).otherwise(F.col("rest.n_chars"))
    return left.select("doc_id", "text", "rest.*", changed.alias("_n_chars")).select(
        *[F.col("_n_chars").alias(c) if c == "n_chars" else F.col(c) for c in docs.columns]
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents so that every source comes near its target share."""
    mixed = mixing.mix(docs.select("doc_id", "text", "source", F.struct("*").alias("row"))).filter("times > 0")
    return mixed.select(F.inline(F.array_repeat("row", F.col("times").cast("int"))))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences of 4,096 tokens."""
    return packing.pack(docs, word_tokenizer())


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("repeated passages", drop_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
