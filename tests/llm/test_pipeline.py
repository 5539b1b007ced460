"""Every stage of the corpus pipeline on its own, with columns it must leave alone."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from thermolake.llm import mixing, packing, quality, queries, spans

#: Names that the operators use themselves, as extra columns of the documents.
EXTRA = ["size", "copies", "copy", "below", "target", "times", "removed_sentences", "removed", "k", "_runs", "row", "rest", "id", "lang"]


@pytest.fixture(scope="module")
def docs(spark, small):
    table = spark.read.parquet(f"{small}/documents.parquet").drop("lang")
    return table.select("*", *[F.concat(F.lit(name), F.col("doc_id")).alias(name) for name in EXTRA]).cache()


def by_id(df, *without: str) -> dict:
    return {r.doc_id: tuple(r[c] for c in df.columns if c not in without) for r in df.collect()}


def test_quality_stage_drops_what_scores_low(spark, small, docs):
    kept = corpus_pipeline.keep_good(spark, docs, small)
    labels = spark.read.parquet(f"{small}/labels.parquet").filter(F.crc32(F.col("doc_id").cast("string")) % 4 != 2)
    scored = docs.select("doc_id", quality.score(docs, quality.fit(docs, labels)).alias("s")).collect()
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in scored if r.s >= queries.GOOD}
    assert by_id(kept).items() <= by_id(docs).items()


def test_near_duplicate_stage_keeps_one_of_each_group(spark, small, docs):
    kept = corpus_pipeline.keep_one_of_each(spark, docs, small)
    groups = queries.near_duplicate_documents(spark, small).collect()
    assert {r.doc_id for r in kept.collect()} == {r.component_id for r in groups}
    assert by_id(kept).items() <= by_id(docs).items()


def test_passage_stage_changes_text_and_length_alone(spark, small, docs):
    left = corpus_pipeline.drop_repeated_passages(spark, docs, small)
    whole = {r.doc_id: (r.text, r.n) for r in spans.remove_repeats(docs.select("doc_id", "text")).withColumnRenamed("removed_sentences", "n").collect()}
    rows = {r.doc_id: r for r in left.collect()}
    assert left.columns == docs.columns and any(n for _, n in whole.values())
    assert set(rows) == {i for i, (text, n) in whole.items() if n == 0 or text.strip(" ")}
    before = by_id(docs, "text", "n_chars")
    for i, r in rows.items():
        assert r.text == whole[i][0] and (whole[i][1] == 0 or r.n_chars == len(r.text))
        assert tuple(r[c] for c in docs.columns if c not in ("text", "n_chars")) == before[i]


def test_mix_stage_takes_documents_as_often_as_the_mix_says(spark, small, docs):
    mixed = corpus_pipeline.mix_sources(spark, docs, small)
    times = {r.doc_id: r.n for r in mixing.mix(docs.select("doc_id", "text", "source")).withColumnRenamed("times", "n").collect()}
    assert Counter(r.doc_id for r in mixed.select("doc_id").collect()) == Counter({i: n for i, n in times.items() if n})
    assert mixed.columns == docs.columns and by_id(mixed).items() <= by_id(docs).items()


def test_packing_keeps_copies_apart(spark, small, docs):
    twice = docs.union(docs)
    placed = corpus_pipeline.pack_sequences(spark, twice, small).filter("length < 4096").groupBy("sequence_id", "doc_id").count()
    assert placed.filter("count > 1").count() == 0
    pieces = packing.pack(docs.select("doc_id", "text"), queries.word_tokenizer())
    assert pieces.agg(F.sum("length")).first()[0] * 2 == corpus_pipeline.pack_sequences(spark, twice, small).agg(F.sum("length")).first()[0]


def test_operators_take_any_extra_column(docs):
    assert set(docs.columns) - {"removed_sentences"} <= set(spans.remove_repeats(docs).columns)
    assert set(docs.columns) <= set(mixing.mix(docs).columns)
    assert spans.remove_repeats(docs).count() == mixing.mix(docs).count() == docs.count()
