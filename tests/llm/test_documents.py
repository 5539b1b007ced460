"""Operators on documents, against plain-Python versions on small rows and the small tables."""

import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from thermolake.llm import (
    fingerprints, language_model, mixing, near_duplicates, packing, quality, queries, sharding, spans, tokens, words,
)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size long, shard string, hash string"
FIRST = "The night was cold and clear. Nobody on the hill had seen the lamp go out. They waited by the gate until dawn. "
SECOND = "A ship came in with the tide. Its crew had not slept for two days. The harbour master wrote down every name. "


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up rows with nulls, empty and very long texts, repeats and clashing column names."""
    rows = [
        (1, FIRST + SECOND), (2, FIRST + SECOND), (3, None), (4, ""), (5, " \t\n "), (6, "One"), (7, "ONE"), (7, "ONE"),
        (None, "no id here"), (8, "word " * 60_000), (9, "x" * 200_000), (10, "a<|endoftext|>b <|ENDOFTEXT|> c"),
        (11, SECOND + "Something else follows here, and it is new."), (12, "café été no-break 12345 it's \U0001f600"),
    ]
    return spark.createDataFrame([(i, t, None, ["a", None, "b"][n % 3], 0, -1, "x", "y") for n, (i, t) in enumerate(rows)], SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def docs(spark, small):
    return {r.doc_id: r.text for r in spark.read.parquet(f"{small}/documents.parquet").collect()}


def shingle_set(text):
    w = words.words(text)
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_fingerprints_estimate_likeness_and_containment(docs):
    texts = [t for t in docs.values() if len(words.words(t)) >= 5][:60]
    for a, b in zip(texts, texts[1:]):
        longer = a + " " + b
        x, y = shingle_set(a), shingle_set(longer)
        assert abs(fingerprints.jaccard(fingerprints.sketch(a), fingerprints.sketch(longer)) - len(x & y) / len(x | y)) < 0.3
        share = fingerprints.contained(fingerprints.sketch(a), fingerprints.sketch(longer))
        assert share is None or share > 0.9
    same = fingerprints.merged(fingerprints.sketch(texts[0]), fingerprints.sketch(texts[1]))
    assert fingerprints.contained(fingerprints.sketch(texts[0]), same) == 1


def test_fingerprints_of_odd_rows(odd_docs, nothing):
    found = {r.doc_id: r for r in odd_docs.select("doc_id", fingerprints.fingerprint("text").alias("f")).collect()}
    assert found[1].f == found[2].f != found[11].f
    assert found[3].f == found[4].f == found[5].f
    assert fingerprints.jaccard(found[3].f, found[4].f) == 1 and fingerprints.jaccard(found[3].f, found[1].f) == 0
    pairs = odd_docs.select(fingerprints.fingerprint("text").alias("f")).select(fingerprints.likeness("f", "f").alias("x"))
    assert {r.x for r in pairs.collect()} == {1.0}
    assert nothing.select(fingerprints.fingerprint("text")).count() == 0


def test_quality_on_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    scored = queries.quality_scores(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").filter("held_out")
    right, n = scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")), F.count("*")).first()
    assert n > 500 and right > 0.97


def test_quality_of_odd_rows(spark, odd_docs, nothing):
    labels = spark.createDataFrame([(1, 1), (2, 1), (6, 0), (7, 0), (None, 1), (4, None)], "doc_id long, quality int")
    for known in (labels, labels.filter("quality = 1"), labels.limit(0)):
        model = quality.fit(odd_docs, known)
        scores = [r[0] for r in odd_docs.select(quality.score(odd_docs, model)).collect()]
        assert len(scores) == 14 and all(0 <= s <= 1 for s in scores)
    assert quality.fit(nothing, labels).score("x") == 0.5


def test_mix_meets_targets(spark, small):
    rows = mixing.mix(spark.read.parquet(f"{small}/documents.parquet")).collect()
    sizes, taken, largest, targets = defaultdict(int), defaultdict(int), defaultdict(int), {}
    for r in rows:
        assert r.size == len(words.words(r.text)) and 0 <= r.times <= 2
        sizes[r.source] += r.size
        taken[r.source] += r.size * r.times
        largest[r.source] = max(largest[r.source], r.size)
        targets[r.source] = r.target
    weights = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted(sizes))}
    wanted, open_, left = {}, set(sizes), 1.5 * sum(sizes.values())
    while True:  # share, stop at twice the size, share the excess again
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if level * weights[s] > 2 * sizes[s]}
        if not full:
            break
        wanted |= {s: 2 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        open_ -= full
    wanted |= {s: level * weights[s] for s in open_}
    for s in sizes:
        assert abs(targets[s] - wanted[s]) < 1e-6 * wanted[s]
        assert abs(taken[s] - targets[s]) <= largest[s] / 2 + 1e-6
    again = mixing.mix(spark.read.parquet(f"{small}/documents.parquet").repartition(7)).collect()
    assert {(r.doc_id, r.times) for r in rows} == {(r.doc_id, r.times) for r in again}


def test_mix_of_odd_rows(odd_docs, nothing):
    rows = mixing.mix(odd_docs).collect()
    assert len(rows) == 14 and {r.source for r in rows} == {"a", "b", None}
    assert all(r.size == len(words.words(r.text)) for r in rows)
    assert mixing.mix(nothing).count() == 0


def test_token_counts_and_packing_equal_the_library(spark, small, odd_docs, nothing, docs):
    file = queries.word_tokenizer()
    library = Tokenizer.from_file(file)
    table = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").union(odd_docs.select(F.col("doc_id") + 10**6, "text"))
    expected = {r.doc_id: library.encode(r.text or "", add_special_tokens=False).ids for r in table.collect()}
    counted = table.select("doc_id", tokens.token_counter(table, file).alias("n")).collect()
    assert len(counted) == 214 and all(r.n == len(expected[r.doc_id]) for r in counted)
    assert nothing.select(tokens.token_counter(nothing, file)).count() == 0

    pieces = packing.pack(table.dropDuplicates(["doc_id"]), file, block_tokens=100_000).collect()
    texts, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        texts[p.doc_id].append((p.start, np.frombuffer(p.tokens, "<u4").tolist()))
        sequences[p.sequence_id].append((p.offset, p.length))
        assert p.length == len(p.tokens) // 4 and p.doc_tokens == len(expected[p.doc_id]) + 1
    assert {k: sum((t for _, t in sorted(v)), []) for k, v in texts.items()} == {k: v + [2] for k, v in expected.items()}
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 4096
    assert packing.pack(nothing, file).count() == 0


def test_punctuation_after_any_character_equals_the_library(spark):
    file = queries.word_tokenizer()
    library = Tokenizer.from_file(file)
    encoder = tokens.WordTokens(library.to_str())
    characters = [chr(c) for c in [*range(0x21, 0x3100), *range(0xAC00, 0xAC80), *range(0x1F600, 0x1F650)]]
    texts = [f"a{c}{mark}" for c in characters for mark in (".", "',")]
    texts += ["'hello', she said", "the dogs'. \u201cHi\u201d. wait\u2026. \u0928\u0940, \u0130. \u0958!"]
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert [text for text, ids in zip(texts, expected) if np.frombuffer(encoder.text_ids(text), "<u4").tolist() != ids] == []
    table = spark.createDataFrame([(text, len(ids)) for text, ids in zip(texts[-400:], expected[-400:])], "text string, n int")
    assert table.filter(tokens.token_counter(table, file) != F.col("n")).count() == 0


def test_capitals_with_combining_marks_equal_the_library():
    library = Tokenizer.from_file(queries.word_tokenizer())
    encoder = tokens.WordTokens(library.to_str())
    marks = [chr(c) for c in [*range(0x300, 0x340), 0x345, 0x1AB0, 0x20D0]]
    texts = [f"a {letter}{mark}x {letter}{mark}{end}" for letter in "ABCDEFGHIJKLMNOPQRSTUVWXYZabyz" for mark in marks for end in ("", ".", "Word")]
    texts += ["\u0130STANBUL", "STRASSE \u1e9e", "\u212a \u212b", "\u03a3\u0391\u03a3 "]
    for text in texts:
        assert np.frombuffer(encoder.text_ids(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, ascii(text)


def test_words_of_letters_equal_the_library_and_skip_its_slow_steps(monkeypatch):
    """Made-up words in many scripts, some of whose letters join, as in Hangul, or change with their neighbours."""
    library = Tokenizer.from_file(queries.word_tokenizer())
    encoder = tokens.WordTokens(library.to_str())
    random = np.random.default_rng(1)
    scripts = [
        (0x41, 0x180), (0x370, 0x530), (0x5D0, 0x700), (0x900, 0xE00), (0x1100, 0x1200), (0x1E00, 0x2000), (0x3040, 0x3100),
        (0xAC00, 0xAD00), (0xFF21, 0xFFDD),
    ]
    letters = [[chr(c) for c in range(*script) if chr(c).isalpha()] for script in scripts]
    made = ["".join(random.choice(letters[i % len(letters)], 1 + i % 7)) for i in range(9000)]
    made += ["\u1100\u1161\u11a8", "\uac00\u11a8", "\u212bngstr\u00f6m", "e\u0301t\u00e9", "\u00c9T\u00c9"]
    texts = [None, "", " \n", *(" ".join(made[i : i + 40]) for i in range(0, len(made), 40)), "a<|endoftext|>b", " x\ty\x1cz "]
    expected = [library.encode(text or "", add_special_tokens=False).ids for text in texts]
    monkeypatch.setattr(tokens, "PART_CHARS", 2000)
    assert [np.frombuffer(ids, "<u4").tolist() if ids else [] for ids in encoder.all_ids(texts)] == expected

    slow = []
    monkeypatch.setattr(encoder, "encode", lambda text: slow.append(text) or b"")
    encoder.text_ids(" ".join(f"{a}\u00e9{b}word" for a in "abcdefghij" for b in "klmnopqrst"))
    assert slow == []


def test_copies_get_different_sequences():
    lengths, owners = [5, 5, 3, 3, 3, 2, 2, 10, 4], ["a", "a", "b", "b", "b", "c", "c", "d", "d"]
    sequences, offsets = packing.best_fit(lengths, 10, owners)
    assert all(len({s for s, o in zip(sequences, owners) if o == owner}) == owners.count(owner) for owner in "abcd")
    places = sorted((s, o, n) for s, o, n in zip(sequences, offsets, lengths))
    assert all(o == (0 if i == 0 or places[i - 1][0] != s else sum(places[i - 1][1:])) for i, (s, o, _) in enumerate(places))
    assert packing.best_fit([1] * 20, 10, [None] * 20)[0] == packing.best_fit([1] * 20, 10, ["x"] * 20)[0]


def test_best_fit_takes_the_tightest_open_sequence():
    random = np.random.default_rng(1)
    lengths = random.integers(1, 65, 500).tolist()
    got, offsets = packing.best_fit(lengths, 64)
    rooms, expected = [], [0] * len(lengths)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        fits = [r for r in rooms if r >= lengths[i]]
        expected[i] = min(fits) if fits else 64
        if fits:
            rooms.remove(min(fits))
        rooms.append(expected[i] - lengths[i])
    assert [64 - o for o in offsets] == expected and max(got) + 1 == len(rooms)


def test_shards_are_even_stable_and_numbered(spark, odd_docs, nothing):
    rows = sharding.assign(spark.range(20_000).withColumnRenamed("id", "doc_id"), shards=8)
    rows = rows.select("*", sharding.shard_of(F.col("doc_id"), 9).alias("grown")).collect()
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown in (r.shard, 8)
    assert all(sorted(s) == list(range(len(s))) and 2200 < len(s) < 2800 for s in slots.values()) and len(slots) == 8
    assert 1900 < sum(r.grown == 8 for r in rows) < 2600
    dealt = sharding.assign(odd_docs, shards=3).collect()
    assert len(dealt) == 14 and sharding.assign(nothing).count() == 0


def test_repeated_passages_go_from_later_documents(spark, odd_docs, nothing):
    rows = {r.doc_id: r for r in spans.remove_repeats(odd_docs).collect()}
    assert rows[1].text == FIRST + SECOND and rows[1].removed_sentences == 0
    assert rows[2].text == "" and rows[3].text is None and rows[4].text == ""
    assert rows[11].text.strip() == "Something else follows here, and it is new."
    assert rows[None].text == "no id here" and len(rows[8].text) < 500
    assert spans.remove_repeats(nothing).count() == 0


def test_sentences_join_to_the_text(docs):
    for text in [*docs.values(), " a. b\n\n c ", "\n", "x" * 99, "no end " * 50]:
        assert "".join(spans.sentences(text)) == text


def test_long_sentences_are_cut_alike_at_any_offset(spark):
    """Invented words without punctuation; each document begins the shared passage at another word of its sentence."""
    random = np.random.default_rng(3)

    def prose(n):
        return [f"w{i}" for i in random.integers(0, 10**6, n)]

    for _ in range(200):
        passage = prose(50)
        first, second = (set(spans.sentences(" ".join(prose(n) + passage + prose(20)))) for n in random.integers(0, 40, 2))
        assert len(first & second) >= 3
    assert all(len(part.split()) <= spans.SENTENCE_WORDS for part in spans.sentences("a b " * 500 + " ".join(prose(500))))
    passage = prose(61)
    rows = [(n, " ".join(prose(30 + n) + passage + prose(25))) for n in range(12)]
    cleaned = spans.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    left = {r.doc_id: len(set(r.text.split()) & set(passage)) for r in cleaned}
    assert left.pop(0) == 61 and all(n < 2 * spans.SENTENCE_WORDS for n in left.values())


def test_near_duplicates_equal_brute_force(spark, small, docs):
    sets = {i: shingle_set(t) for i, t in docs.items()}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for n, i in enumerate(ids):
        for j in ids[n + 1 :]:
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    rows = queries.near_duplicate_documents(spark, small).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {i: (len(sets[i]), find(i), find(i) == i) for i in ids}
    assert any(not r.kept for r in rows)


def test_near_duplicate_chains_and_large_groups(spark):
    """Each text changes the one before a little, and one base text has many differing copies."""
    base = [f"w{i}" for i in range(60)]
    rows, text = [], list(base)
    for i in range(20):
        rows.append((i, " ".join(text)))
        text = text[:-2] + [f"n{i}a", f"n{i}b"] if i % 2 else [f"m{i}a", f"m{i}b"] + text[2:]
        text = text[3:] + [f"k{i}{j}" for j in range(3)]
    other = [f"v{i}" for i in range(100)]
    rows += [(100 + i, " ".join(other[:50] + [f"only{i}"] + other[50:])) for i in range(300)]
    found = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {found[100 + i] for i in range(300)} == {100}
    sets = {i: shingle_set(t) for i, t in rows[:20]}
    for i in range(19):
        linked = 100 * len(sets[i] & sets[i + 1]) >= 75 * len(sets[i] | sets[i + 1])
        assert linked == (found[i] == found[i + 1])


def test_near_duplicates_of_odd_rows(odd_docs, nothing):
    rows = near_duplicates.near_duplicates(odd_docs).collect()
    groups = {r.doc_id: r.component_id for r in rows}
    assert len(rows) == 14 and groups[2] == 1 and groups[7] == 6 and groups[3] == 3 and groups[4] == 4 and groups[None] is None
    assert near_duplicates.near_duplicates(nothing).count() == 0


def test_sentence_runs_are_hashed_once(spark):
    read = spark.sparkContext.accumulator(0)

    def note(batches):
        for rows in batches:
            read.add(len(rows))
            yield rows

    table = spark.createDataFrame([(1, FIRST + SECOND), (2, FIRST + SECOND)], "doc_id long, text string")
    cleaned = spans.remove_repeats(table.mapInPandas(note, table.schema)).collect()
    assert {r.doc_id: r.text for r in cleaned} == {1: FIRST + SECOND, 2: ""}
    assert read.value == 4  # once for the runs and once for the texts


def test_sentence_runs_are_dealt_once(spark):
    table = spark.createDataFrame([(1, FIRST + SECOND), (2, FIRST + SECOND)], "doc_id long, text string")
    cleaned = spans.remove_repeats(table)
    assert {r.doc_id: r.text for r in cleaned.collect()} == {1: FIRST + SECOND, 2: ""}
    assert "ReusedExchange" in cleaned._jdf.queryExecution().executedPlan().toString()


def test_language_model_scores(spark, small, docs):
    rows = {r.doc_id: r for r in queries.language_model_scores(spark, small).collect()}
    counts, total = defaultdict(int), 0
    for i, text in docs.items():
        if zlib.crc32(str(i).encode()) % 7 != 2:
            for token in [*words.words(text), b""]:
                counts[token] += 1
                total += 1
    assert set(rows) == set(docs)
    for i, text in docs.items():
        found = [*words.words(text), b""]
        assert rows[i].n_tokens == len(found) and rows[i].n_known == sum(t in counts for t in found) and rows[i].train_tokens == total
        expected = sum(np.log10((counts.get(t, 0) + 1) / (total + len(counts) + 1)) for t in found)
        assert abs(rows[i].base_score - expected) < 1e-6 * abs(expected)
        assert rows[i].score < 0


def test_language_model_prefers_its_language(spark):
    """Made-up training texts: seen words beat their reversed spelling, though neither text was seen."""
    text = (FIRST + SECOND).split()
    rows = [(i, " ".join(text[i % 30 :] + text[: i % 30])) for i in range(60)] + [(100, "the harbour lamp"), (101, "eht ruobrah pmal"), (102, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    scores = {r.doc_id: r for r in language_model.score(table, F.col("doc_id") < 100).collect()}
    assert scores[100].score > scores[101].score and scores[102].n_tokens == 1


def test_language_model_knows_the_order_of_words(spark):
    """Made-up texts: one not learned from, which repeats learned passages, scores above its words in another order."""
    text = (FIRST + SECOND).split()
    shuffled = [text[i] for i in np.random.default_rng(1).permutation(len(text))]
    rows = [(i, " ".join(text[i % 30 :] + text[: i % 30])) for i in range(60)] + [(100, " ".join(text)), (101, " ".join(shuffled))]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    scores = {r.doc_id: r for r in language_model.score(table, F.col("doc_id") < 100).collect()}
    assert scores[100].score > 0.5 * scores[101].score and scores[100].score > scores[100].base_score


def test_word_sequences_match_a_plain_count(spark):
    texts = ["a b c d a b c d", "x a b c e", "a b c d", None, "", "b c", "a b c d e a b c"]
    table = spark.createDataFrame([(t,) for t in texts], "text string")
    found = language_model.count_sequences(table, "text", 40)
    expected = defaultdict(int)
    for text in texts:
        tokens = [*words.words(text), b""]
        for size in language_model.CONTEXTS:
            for key in language_model.sequence_keys(words.word_hashes(tokens), size)[size:]:
                expected[key] += 1
    kept = {key: n for key, n in expected.items() if n > 1}
    assert dict(zip(found.keys, np.diff(found.reach))) == kept and len(kept) > 4


def test_language_model_scores_alike_with_sequences_in_memory_or_not(spark, odd_docs, monkeypatch):
    """Made-up texts in one partition, so that the spelling is learned in the same order both times."""
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 1 << 16)
    text = (FIRST + SECOND).split()
    rows = [(2**60 + i, " ".join(text[i % 30 :] + text[: i % 30])) for i in range(60)] + [(100, FIRST), (None, SECOND)]
    table = odd_docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string")).coalesce(1)
    training = F.coalesce(F.col("doc_id") % 5 != 0, F.lit(False))
    in_memory, in_blocks = (
        sorted((r.doc_id or 0, r.n_tokens, r.n_known, round(r.score, 6)) for r in language_model.score(table, training, in_memory=n).collect())
        for n in (1 << 30, 0)
    )
    assert in_memory == in_blocks and len(in_memory) == 76


def test_followers_match_a_plain_count():
    """Made-up keys of full length that differ in their last bits only, some of them in several blocks."""
    keys = np.array([2**63 + 5, 2**63 + 6, 2**63 + 5, 2**63 + 7, 2**62, 2**62 + 1, 2**62 + 1, 9], np.uint64)
    counts = np.array([1, 3, 1, 1, 1, 0, 1, 0])
    all_times, times = language_model.count_followers(keys, counts)
    assert times.tolist() == [2, 3, 2, 0, 0, 0, 0, 0] and all_times.tolist() == [5, 5, 5, 5, 0, 0, 0, 0]


def test_word_sequences_are_sent_in_few_bytes():
    """Made-up words, nearly all of whose sequences differ: both contexts of a token take less than seven bytes."""
    hashes = words.word_hashes([b"%d" % i for i in np.random.default_rng(1).zipf(1.3, 300_000)])
    asked = np.sort(language_model.joint_keys(hashes, np.arange(len(hashes))))
    packed = language_model.pack(asked)
    assert (language_model.unpack(packed) == asked).all() and len(packed) < 7 * len(hashes)


def test_chances_after_a_context_add_up_to_one(spark):
    texts = ["a b c d"] * 3 + ["a b c e"] * 2 + ["x b c f"] * 4 + ["a b c"] * 2
    sequences = language_model.count_sequences(spark.createDataFrame([(t,) for t in texts], "text string"), "text", 50)
    total = 0.0
    for word in [b"d", b"e", b"f", b"", b"new"]:
        hashes = words.word_hashes([b"a", b"b", b"c", word])
        ahead, rest = language_model.from_context(sequences, hashes, np.zeros(4, int), np.arange(4), np.zeros(4, bool))
        total += ahead[3]
    assert 0 < rest[3] < 1 and abs(total + rest[3] - 1) < 1e-9


def test_language_model_of_odd_rows(odd_docs, nothing):
    assert language_model.score(odd_docs, F.col("doc_id") != 2).count() == 14
    assert language_model.score(odd_docs, F.lit(False)).filter("score < 0").count() == 14
    assert language_model.score(nothing, F.lit(True)).count() == 0


def test_language_model_keeps_large_counts(spark):
    """Invented tokens; three of four begin with b, the others with a."""
    rows = spark.range(300_000, numPartitions=4).select(
        F.concat(F.when(F.col("id") % 4 == 0, "a").otherwise("b"), F.hex("id")).cast("binary").alias("token")
    )
    table, _ = language_model.fit(rows)
    symbols = rows.agg(F.sum(F.octet_length("token") + 1)).first()[0]
    assert table.sum() == symbols * 8 * len(language_model.ORDERS)
    seventh = language_model.spell([b"b"]).slots[0, 6]
    assert abs(language_model.table_odds(table)[seventh] - np.log(3)) < 0.01


def test_frequent_tokens_are_chosen_in_parallel(spark):
    def note_task(batches):
        for rows in batches:
            yield rows.assign(chance=float(TaskContext.get().partitionId()))

    rows = spark.range(0, 400, numPartitions=4).selectExpr("id * 7919 % 400 AS hash", "id + 1 AS n")
    noted = rows.mapInPandas(note_task, "hash long, n long, chance double")
    hashes, counts, tasks = language_model.most_frequent(noted)
    assert hashes.tolist() == list(range(400)) and ((counts - 1) * 7919 % 400 == hashes).all()
    assert set(tasks) == {0, 1, 2, 3}


def test_spellings_never_exceed_a_distribution():
    """All words of one or two letters are different outcomes, so their chances add up to at most 1."""
    spelled = [bytes([a]) for a in range(97, 123)] + [bytes([a, b]) for a in range(97, 123) for b in range(97, 123)] + [b""]
    table = np.minimum(language_model.count_contexts(language_model.spell(spelled)), 65_535)
    weights = language_model.combine(*language_model.learn(table, [spelled])[:3])
    chances = language_model.spelling(language_model.table_odds(table), weights, spelled)
    assert (chances > 0).all() and chances.sum() <= 1
