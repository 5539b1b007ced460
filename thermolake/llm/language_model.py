"""Score texts by a language model that mixes hashed-context bit predictors.

Tokens are words and one end per text. The chance of a token has four parts:

* Its spelling. A token is spelled out bit by bit. For each bit, predictors
  that know the one to five bytes before it give odds from counts in one hashed
  table. A gate, chosen by how many contexts are known and by the position in
  the byte, selects the weights that combine the odds, and a final table
  corrects the result where it was off in training.
* Its count in the training texts, less a discount that pays for spellings.
* Its count so far in the text itself, which weighs more as the text goes on.
* The two and three words before it. Word sequences that occur at least twice in
  the training texts are kept by hash, all of them. For each token whose context is
  known, a bit says whether one of the words that followed it elsewhere comes
  next. The bit is predicted from how it turned out so far in the text, apart
  for each outcome at the token before, so the prediction adapts as the text goes on.

Spelling and count depend on the token alone. So each distinct token is scored
once, and texts look their tokens up: frequent ones in a broadcast table of
fixed size, others by a join. Word sequences are looked up in memory while all
fit. In larger corpora, blocks of texts send theirs to be counted, each part of
the keys in one group, and get the counts back. One key names a token with the
three words before it, and the keys of both contexts follow from it. Numbers are
compressed before they are sent. An occurrence in a training text is no evidence
for itself in its context, so texts learned from and others compare.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermolake.llm.tables import save
from thermolake.llm.words import mix, word_hashes, words

#: The counts of all contexts share a table of this many slots, moved in so many parts.
TABLE_BITS = 21
SLOTS = 1 << TABLE_BITS
PARTS = 256
#: Bytes that each predictor knows.
ORDERS = (1, 2, 3, 5)
GATES = 8 * (len(ORDERS) + 1)
#: Odds are corrected at this many points from -15 to 15.
STEPS = 33
#: Taken from each token's count in favour of spellings.
DISCOUNT = 0.6
#: Tokens of a text after which its own counts weigh as much as the corpus.
MEMORY = 2000
#: Distinct tokens that a task counts at a time, that are spelled at a time, and that texts look up without a join.
MOST_COUNTED = 400_000
CHUNK = 4096
FREQUENT = 1 << 19
#: Words in the contexts of whole words, the longest first.
CONTEXTS = (3, 2)
#: Low bits of a sequence's key that name its last word; 32 others name its context.
LAST_WORD = np.uint64((1 << 16) - 1)
#: Sequences that a task counts at a time and that are added up in one group.
SEQUENCES_COUNTED = 1 << 21
#: Training tokens up to which texts look up all repeated sequences in memory; there are no more of these than tokens.
TOKENS_IN_MEMORY = 1 << 20
#: Characters of text in a block that asks for its sequences' counts at once, and bytes of text for each group that answers.
BLOCK_BYTES = 1 << 23
#: Chance that a known context holds before a text shows its own, if the context one token before was unknown, wrong
#: or right, and the number of tokens that this expectation weighs.
EXPECTED = (0.5, 0.1, 0.9)
EXPECTED_WEIGHT = 2

_STEP = np.uint64(0x9E3779B97F4A7C15)


class Spelled(NamedTuple):
    """Bits of some tokens: for every predictor the slots of their contexts, then the bits and their tokens."""

    slots: np.ndarray
    bits: np.ndarray
    owner: np.ndarray


class Texts(NamedTuple):
    """Some texts: keys, row numbers, whether each is learned from, bytes and tokens of each, hashes of the distinct
    tokens, and which of these stands at every place, one text after another."""

    k: list[str | None]
    row: np.ndarray
    trains: np.ndarray
    n_bytes: np.ndarray
    lengths: np.ndarray
    distinct: np.ndarray
    which: np.ndarray


class Weights(NamedTuple):
    """Mixing weights by gate, and the corrected chance by gate and mixed odds."""

    mixing: np.ndarray
    correction: np.ndarray


def spell(tokens: list[bytes]) -> Spelled:
    """Spell tokens bit by bit; a word ends with a space, and the end of a text is a line feed."""
    spelled = [token + b" " if token else b"\n" for token in tokens]
    flat = np.frombuffer(b"".join(bytes(8) + s for s in spelled), np.uint8)
    lengths = np.fromiter(map(len, spelled), np.int64, len(spelled))
    owner = np.repeat(np.arange(len(spelled)), lengths)
    at = np.arange(len(owner)) + 8 * (owner + 1)
    symbols = flat[at]
    before = np.ndarray((len(flat) - 7,), "<u8", flat, 0, (1,))[at - 8]  # the byte just before is the highest
    places = np.arange(8, dtype=np.uint8)
    nodes = ((1 << places) | (symbols[:, None] >> (8 - places))).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    bits = (symbols[:, None] >> (7 - places)) & 1
    slots = np.empty((len(ORDERS), len(owner), 8), np.int32)
    for i, order in enumerate(ORDERS):
        context = mix((before >> np.uint64(64 - 8 * order)) * _STEP + np.uint64(i))
        slots[i] = ((context[:, None] + nodes) * _STEP) >> np.uint64(64 - TABLE_BITS)
    return Spelled(slots.reshape(len(ORDERS), -1), bits.ravel(), np.repeat(owner, 8))


def log_odds(ones: np.ndarray, zeros: np.ndarray) -> np.ndarray:
    """Log odds of a 1 from counts of any size; a little is added to each."""
    little = np.float32(0.1)
    return np.log((ones.astype(np.float32) + little) / (zeros.astype(np.float32) + little))


def count_contexts(spelled: Spelled) -> np.ndarray:
    """How often each slot's context was followed by 0 (first half) and by 1."""
    return np.bincount((spelled.slots + spelled.bits * np.int32(SLOTS)).ravel(), minlength=2 * SLOTS)


def _known_odds(odds_of: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Odds in some slots, 0 where unknown, and the gate of each bit: the number of known odds and the position in the byte."""
    odds = np.take(odds_of, slots)
    known = np.isfinite(odds)
    odds[~known] = 0
    places = np.tile(np.arange(8, dtype=np.uint8), odds.shape[1] // 8)
    return odds, np.add.reduce(known.view(np.uint8), axis=0, dtype=np.uint8) * np.uint8(8) + places


def _mixed(mixing: np.ndarray, odds: np.ndarray, gate: np.ndarray) -> np.ndarray:
    gate = gate.astype(np.intp)
    return np.clip(sum(np.take(column, gate) * row for column, row in zip(np.ascontiguousarray(mixing.T, np.float32), odds)), -15, 15)


def learn(table: np.ndarray, chunks: Iterator[list[bytes]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Fit mixing weights chunk by chunk with Newton steps, and record what followed the mixed odds.

    Each token is predicted as if the table had not counted it. Returns the
    weights, hits and trials by gate and odds, and the number of tokens.
    """
    weights = np.full((GATES, len(ORDERS)), 1 / len(ORDERS))
    curvature = np.tile(np.eye(len(ORDERS)) * 10.0, (GATES, 1, 1))
    hits, trials, seen = np.zeros(GATES * STEPS), np.zeros(GATES * STEPS), 0
    zeros, ones = table[:SLOTS], table[SLOTS:]
    odds_of = np.concatenate([  # for a 0 to predict, then for a 1
        table_odds(np.concatenate([np.maximum(zeros - 1, 0), ones])), table_odds(np.concatenate([zeros, np.maximum(ones - 1, 0)])),
    ])
    for tokens in chunks:
        spelled = spell(tokens)
        odds, gate = _known_odds(odds_of, spelled.slots + spelled.bits * np.int32(SLOTS))
        mixed = _mixed(weights, odds, gate)
        chance = 1 / (1 + np.exp(-mixed))
        cell = gate.astype(np.int64) * STEPS + np.rint((mixed + 15) * ((STEPS - 1) / 30)).astype(np.int64)
        hits += np.bincount(cell, spelled.bits, GATES * STEPS)
        trials += np.bincount(cell, minlength=GATES * STEPS)
        order = np.argsort(gate, kind="stable")
        edges = np.searchsorted(gate[order], np.arange(GATES + 1))
        for g in np.flatnonzero(np.diff(edges)):
            rows = order[edges[g] : edges[g + 1]]
            x = odds[:, rows]
            curvature[g] += (x * (chance[rows] * (1 - chance[rows]))) @ x.T
            step = np.linalg.solve(curvature[g], x @ (spelled.bits[rows] - chance[rows]))
            weights[g] += step * min(1.0, 0.2 / max(1e-9, np.abs(step).max()))
        seen += len(tokens)
    return weights, hits, trials, seen


def combine(weights: np.ndarray, hits: np.ndarray, trials: np.ndarray) -> Weights:
    """Weights with the correction that the recorded hits and trials imply."""
    expected = np.tile(1 / (1 + np.exp(-np.linspace(-15, 15, STEPS))), GATES)
    return Weights(weights, ((hits + 20 * expected) / (trials + 20)).reshape(GATES, STEPS))


def table_odds(table: np.ndarray) -> np.ndarray:
    """Log odds of a 1 in every slot; not a number where nothing was counted."""
    return np.where(table[:SLOTS] + table[SLOTS:] > 0, log_odds(table[SLOTS:], table[:SLOTS]), np.float32(np.nan))


def spelling(odds_of: np.ndarray, weights: Weights, tokens: list[bytes]) -> np.ndarray:
    """Probability of each token's spelling, from the odds of every slot."""
    spelled = spell(tokens)
    odds, gate = _known_odds(odds_of, spelled.slots)
    mixed = _mixed(weights.mixing, odds, gate)
    step = (mixed + 15) * ((STEPS - 1) / 30)
    low = np.minimum(step.astype(np.int64), STEPS - 2)
    share = step - low
    correction, cell = weights.correction.ravel(), gate * np.int64(STEPS) + low
    learned = np.take(correction, cell) * (1 - share) + np.take(correction, cell + 1) * share
    one = np.clip((1 / (1 + np.exp(-mixed)) + learned) / 2, 1e-6, 1 - 1e-6)
    return np.exp(np.bincount(spelled.owner, np.log(np.where(spelled.bits == 1, one, 1 - one)), len(tokens)))


def stable_order(values: np.ndarray) -> np.ndarray:
    """Places of whole numbers from 0 in rising order, equal ones as they stand.

    Sorting numbers is much faster than sorting their places, so the places
    travel in the low bits if there is room.
    """
    bits = len(values).bit_length()
    if int(values.max(initial=0)).bit_length() + bits > 63:
        return np.argsort(values, kind="stable")
    return np.sort(values << bits | np.arange(len(values))) & ((1 << bits) - 1)


def number_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct 64-bit values in rising order, and which of them stands at each place."""
    order = stable_order((values & np.uint64(0xFFFFFFFF)).view(np.int64))
    order = order[stable_order((values >> np.uint64(32)).view(np.int64)[order])]
    ordered = values[order]
    new = np.ones(len(values), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    which = np.empty(len(values), np.int64)
    which[order] = np.cumsum(new) - 1
    return ordered[new], which


def earlier(which: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each token occurred before in its text, and how many tokens stand before it; texts follow each other."""
    tokens = owner * (which.max(initial=0) + 1) + which
    order = stable_order(tokens)
    new = np.diff(tokens[order], prepend=-1) != 0
    places = np.arange(len(order))
    times = np.empty(len(order), np.int64)
    times[order] = places - np.maximum.accumulate(np.where(new, places, 0))
    return times, places - np.searchsorted(owner, owner)


def sequence_keys(hashes: np.ndarray, size: int) -> np.ndarray:
    """Key of every token with the ``size`` tokens before it; the first ``size`` keys have no meaning."""
    context = np.full(len(hashes), size, np.uint64)
    for i in range(1, size + 1):
        context = context * _STEP + np.roll(hashes, i)
    return (mix(context) >> np.uint64(32) << np.uint64(16)) | (hashes >> np.uint64(48))


def joint_keys(hashes: np.ndarray, place: np.ndarray) -> np.ndarray:
    """Key of every token with the three words before it, for tokens that have at least two.

    The upper 32 bits name the two words before the token, the next 16 the word
    before these (0: none), and the others the token.
    """
    pair = sequence_keys(hashes, 2)
    third = np.where(place >= 3, np.roll(hashes, 3) >> np.uint64(48) | np.uint64(1), np.uint64(0))
    return ((pair >> np.uint64(16) << np.uint64(32)) | (third << np.uint64(16)) | (pair & LAST_WORD))[place >= 2]


def without_third(keys: np.ndarray) -> np.ndarray:
    """Keys of the tokens with two words before them."""
    return (keys >> np.uint64(32) << np.uint64(16)) | (keys & LAST_WORD)


def pack(values: np.ndarray) -> bytes:
    """Compress whole numbers from 0 in as few bytes each as the largest needs; the highest bytes of all lie together, and so on."""
    width = np.min_scalar_type(values.max(initial=0)).itemsize
    planes = values.astype(f"<u{width}").view(np.uint8).reshape(-1, width).T.tobytes()
    return bytes([width]) + len(values).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpack(packed: bytes) -> np.ndarray:
    """Packed numbers, as unsigned ones of the width they were sent in."""
    width, size = packed[0], int.from_bytes(packed[1:9], "little")
    planes = pa.decompress(packed[9:], width * size, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(width, -1).T).view(f"<u{width}").ravel()


class Sequences:
    """Sorted keys of word sequences with their counts, to look up what followed a context."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray):
        order = np.argsort(keys)
        self.keys, self.reach = keys[order], np.concatenate([[0], np.cumsum(counts[order], dtype=np.int64)])
        self.begins = np.zeros(1 << 24, bool)
        self.begins[self.keys >> np.uint64(24)] = True

    def __reduce__(self) -> tuple:
        """Travel as keys and small counts; the rest is built again on arrival."""
        counts = np.diff(self.reach)
        return Sequences, (self.keys, counts.astype(np.min_scalar_type(counts.max(initial=0))))

    def look_up(self, hashes: np.ndarray, size: int, own: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Places where the ``size`` tokens before are a known context, how often it was counted, and how often with the same next token.

        ``own`` says where the sequence itself was counted once, which is taken off.
        """
        keys = sequence_keys(hashes, size)
        places = np.flatnonzero(self.begins[keys >> np.uint64(24)])
        wanted = keys[places]
        low = self.reach[np.searchsorted(self.keys, wanted & ~LAST_WORD)]
        high = self.reach[np.searchsorted(self.keys, wanted | LAST_WORD, "right")]
        places, wanted, all_times = places[high > low], wanted[high > low], (high - low)[high > low]
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        same = self.keys[at] == wanted
        times = np.where(same, self.reach[at + 1] - self.reach[at], 0)
        taken = same & own[places]
        all_times, times = all_times - taken, times - taken
        known = all_times > 0
        return places[known], all_times[known], times[known]


class Answers:
    """What followed the contexts of some texts: by size of context, how often each place's context and sequence were counted."""

    def __init__(self, told: dict[int, tuple[np.ndarray, np.ndarray]]):
        self.told = told

    def look_up(self, hashes: np.ndarray, size: int, own: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The same as ``Sequences.look_up``, for the places of these texts."""
        all_times, times = self.told[size]
        taken = (times > 0) & own
        places = np.flatnonzero(all_times > taken)
        return places, (all_times - taken)[places], (times - taken)[places]


def chance_of_holding(right: np.ndarray, tried: np.ndarray, gate: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Chance that each known context holds, from how those tried earlier in the same text and gate turned out."""
    chance = np.empty(len(right))
    for g, expected in enumerate(EXPECTED):
        rows = np.flatnonzero(gate == g)
        first = np.searchsorted(owner[rows], owner[rows])
        before = [np.cumsum(events[rows]) - events[rows] for events in ((right & tried).astype(np.int64), tried.astype(np.int64))]
        hits, trials = (total - total[first] for total in before)
        chance[rows] = (hits + EXPECTED_WEIGHT * expected) / (trials + EXPECTED_WEIGHT)
    return chance


def from_context(
    sequences: Sequences | Answers, hashes: np.ndarray, owner: np.ndarray, place: np.ndarray, trains: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Each token's chance by the words before it, and the share of its chance without them that adds to it.

    A shorter context is tried where no longer one was right. Over all words
    that could come next, the chances and the share add up to one.
    """
    chance, rest = np.zeros(len(hashes)), np.ones(len(hashes))
    settled = np.zeros(len(hashes), bool)
    for size in CONTEXTS:
        places, all_times, times = sequences.look_up(hashes, size, trains)
        inside = place[places] >= size
        places, all_times, times = places[inside], all_times[inside], times[inside]
        outcome = np.where(settled, 2, 0).astype(np.int8)
        outcome[places] = np.maximum(outcome[places], 1 + (times > 0))
        gate = outcome[places - 1]
        holds = chance_of_holding(times > 0, ~settled[places], gate, owner[places])
        chance[places] += rest[places] * holds * times / all_times
        rest[places] *= 1 - holds
        settled[places[times > 0]] = True
    return chance, rest


def read_texts(rows: pd.DataFrame) -> Texts:
    """Hash the words and the end of texts given as rows of row, k, text and trains; frequent tokens get small numbers."""
    tokens = [words(value) for value in rows["text"]]
    lengths = np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1
    n_bytes = np.fromiter((sum(map(len, t)) + len(t) + 1 for t in tokens), np.int64, len(tokens))
    hashes = word_hashes([token for t in tokens for token in (*t, b"")])
    distinct, which = number_values(hashes)
    order = np.argsort(-np.bincount(which), kind="stable")
    number = np.empty(len(order), np.int64)
    number[order] = np.arange(len(order))
    return Texts(rows["k"].tolist(), rows["row"].to_numpy(), rows["trains"].to_numpy(bool), n_bytes, lengths, distinct[order], number[which])


def _chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for i in range(0, len(batch), CHUNK):
            yield batch.iloc[i : i + CHUNK]


def count_tokens(docs: DataFrame, text: str, training: str) -> DataFrame:
    """Every distinct token of all texts with its hash and its count in the training texts."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> pd.DataFrame:
            tokens = [*learned, *(other - learned.keys())]
            frame = pd.DataFrame({"hash": word_hashes(tokens).view(np.int64), "token": tokens, "n": [learned[t] for t in tokens]})
            learned.clear(), other.clear()
            return frame

        learned, other = Counter(), set()
        for batch in batches:
            for value, trains in zip(batch[text], batch[training]):
                (learned if trains else other).update([*words(value), b""])
                if len(learned) + len(other) > MOST_COUNTED:
                    yield rows()
        yield rows()

    counted = docs.select(text, training).mapInPandas(count, "hash long, token binary, n long")
    return counted.groupBy("hash").agg(F.min("token").alias("token"), F.sum("n").alias("n"))


def count_sequences(docs: DataFrame, text: str, tokens: int) -> Sequences:
    """All word sequences that occur at least twice in the texts, which have ``tokens`` tokens, to be held in memory.

    A task adds up its own sequences first, and these are dealt to groups by
    key, so neither a frequent context nor a frequent sequence meets in one
    group. Texts too many for this ask by ``answer_sequences``.
    """
    groups = min(1 << 16, 1 + tokens * len(CONTEXTS) // SEQUENCES_COUNTED)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def rows() -> pd.DataFrame:
            keys, counts = np.unique(np.concatenate([np.empty(0, np.uint64), *waiting]), return_counts=True)
            group = (mix(keys) % np.uint64(groups)).astype(np.uint16)
            order = np.argsort(group, kind="stable")
            edges = np.searchsorted(group[order], np.arange(groups + 1))
            keys, counts = keys[order], counts[order].astype(np.uint32)
            filled = np.flatnonzero(np.diff(edges))
            waiting.clear()
            return pd.DataFrame({
                "part": filled, "keys": [pack(keys[edges[g] : edges[g + 1]]) for g in filled],
                "counts": [counts[edges[g] : edges[g + 1]].tobytes() for g in filled],
            })

        waiting: list[np.ndarray] = []
        for batch in batches:
            for value in batch[text]:
                hashes = word_hashes([*words(value), b""])
                waiting += [sequence_keys(hashes, size)[size:] for size in CONTEXTS]
            if sum(map(len, waiting)) > SEQUENCES_COUNTED:
                yield rows()
        yield rows()

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        keys, which = np.unique(np.concatenate(list(map(unpack, parts["keys"]))).astype(np.uint64), return_inverse=True)
        counts = np.bincount(which, np.frombuffer(b"".join(parts["counts"]), np.uint32)).astype(np.int64)
        keys, counts = keys[counts > 1], counts[counts > 1]
        return pd.DataFrame({"keys": [keys.tobytes()], "counts": [counts.tobytes()]})

    counted = docs.select(text).mapInPandas(count, "part int, keys binary, counts binary")
    kept = counted.groupBy("part").applyInPandas(add, "keys binary, counts binary").collect()
    return Sequences(*(np.frombuffer(b"".join(row[c] for row in kept), kind) for c, kind in (("keys", np.uint64), ("counts", np.int64))))


def block_texts(docs: DataFrame) -> DataFrame:
    """Texts with the columns row, k, text and trains, hashed and packed in blocks of limited size, one block a row."""

    def pack_rows(rows: list[tuple]) -> pd.DataFrame:
        texts = read_texts(pd.DataFrame(rows, columns=["row", "k", "text", "trains"]))
        return pd.DataFrame({"block": texts.row[:1], "k": [texts.k]} | {c: [pack(getattr(texts, c))] for c in Texts._fields[1:]})

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        waiting, size = [], 0
        for batch in batches:
            for row in zip(*(batch[c] for c in ("row", "k", "text", "trains"))):
                waiting.append(row)
                size += len(row[2] or "") + 1
                if size >= BLOCK_BYTES:
                    yield pack_rows(waiting)
                    waiting, size = [], 0
        if waiting:
            yield pack_rows(waiting)

    schema = "block long, k array<string>, " + ", ".join(f"{c} binary" for c in Texts._fields[1:])
    return docs.select("row", "k", "text", "trains").mapInPandas(fill, schema)


def unpack_texts(block: pd.DataFrame) -> Texts:
    k, row, trains, n_bytes, lengths, distinct, which = (block[c].iloc[0] for c in Texts._fields)
    row, n_bytes, lengths, which = (unpack(c).astype(np.int64) for c in (row, n_bytes, lengths, which))
    return Texts(list(k), row, unpack(trains).astype(bool), n_bytes, lengths, unpack(distinct).astype(np.uint64), which)


def count_followers(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every key, how often sequences with its context were counted, and the key itself; a sequence counted once doesn't count.

    A key may stand in several places, each with a count of its own.
    """
    found, times = np.unique(keys[counts > 0], return_counts=True)
    more = counts > 1
    times += np.bincount(np.searchsorted(found, keys[more]), counts[more] - 1, len(found)).astype(np.int64)
    found, times = found[times > 1], times[times > 1]
    starts = np.flatnonzero(np.diff(found | LAST_WORD, prepend=np.uint64(0)))
    contexts, sums = found[starts] | LAST_WORD, np.add.reduceat(times, starts) if len(starts) else times
    all_times, own_times = np.zeros((2, len(keys)), np.int64)
    at = np.searchsorted(contexts, keys | LAST_WORD)
    known = np.flatnonzero(np.append(contexts, np.uint64(0))[at] == keys | LAST_WORD)
    all_times[known] = sums[at[known]]
    at = np.searchsorted(found, keys[known])
    same = np.append(found, np.uint64(0))[at] == keys[known]
    own_times[known[same]] = times[at[same]]
    return all_times, own_times


def answer_sequences(blocks: DataFrame, parts: int) -> DataFrame:
    """For every block of texts, how often its sequences and their contexts occur in the training texts of all blocks.

    A block's keys are cut into ``parts`` ranges, and each range is added up in
    one group, where a block holds a sequence once. Sequences that occur once
    don't count. A block's answers, by part, are in the order of its sorted keys:
    for each size of context, the times of the contexts, then of the sequences.
    """

    def ask(block: pd.DataFrame) -> pd.DataFrame:
        texts = unpack_texts(block)
        place = np.arange(len(texts.which)) - np.repeat(np.cumsum(texts.lengths) - texts.lengths, texts.lengths)
        asked = joint_keys(texts.distinct[texts.which], place)
        keys, _ = np.unique(asked, return_counts=True)  # sorts, which is much faster than the hashing done without counts
        learned, times = np.unique(asked[np.repeat(texts.trains, texts.lengths)[place >= 2]], return_counts=True)
        counts = np.zeros(len(keys), np.int64)
        counts[np.searchsorted(keys, learned)] = times
        # The upper 32 bits name the shorter context, so no context is cut.
        edges = np.searchsorted(((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32), np.arange(parts + 1))
        filled = np.flatnonzero(np.diff(edges))
        return pd.DataFrame({
            "part": filled, "block": np.full(len(filled), block["block"].iloc[0]),
            "keys": [pack(keys[edges[g] : edges[g + 1]]) for g in filled],
            "counts": [pack(counts[edges[g] : edges[g + 1]]) for g in filled],
        })

    def answer(asked: pd.DataFrame) -> pd.DataFrame:
        slices = list(map(unpack, asked["keys"]))
        keys, counts = np.concatenate(slices).astype(np.uint64), np.concatenate(list(map(unpack, asked["counts"]))).astype(np.int64)
        told = np.stack([*count_followers(keys, counts), *count_followers(without_third(keys), counts)])
        ends = np.cumsum(list(map(len, slices)))[:-1]
        return pd.DataFrame({"part": asked["part"], "block": asked["block"], "told": [pack(t.ravel()) for t in np.split(told, ends, axis=1)]})

    asked = blocks.groupBy("block").applyInPandas(ask, "part int, block long, keys binary, counts binary")
    return asked.groupBy("part").applyInPandas(answer, "part int, block long, told binary")


def read_answers(answers: pd.DataFrame, hashes: np.ndarray, place: np.ndarray) -> Answers:
    """Deal a block's answers to the places of its texts."""
    told = [unpack(part).reshape(4, -1) for part in answers.sort_values("part")["told"]]
    _, which = number_values(joint_keys(hashes, place))
    places = np.flatnonzero(place >= 2)
    by_place = [np.zeros(len(hashes), np.int64) for _ in range(4)]
    for row, values in zip(by_place, zip(*told)):
        row[places] = np.concatenate(values)[which]
    return Answers({3: (by_place[0], by_place[1]), 2: (by_place[2], by_place[3])})


def fit(tokens: DataFrame) -> tuple[np.ndarray, Weights]:
    """Context counts and weights, learned from every row of a saved table with the column ``token``.

    Each task fits weights on its tokens, and they are averaged by the number
    of tokens.
    """

    def tabulate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table = np.zeros(2 * SLOTS, np.int64)
        for chunk in _chunks(batches):
            spelled = spell(chunk["token"].tolist())
            np.add.at(table, (spelled.slots + spelled.bits * np.int32(SLOTS)).ravel(), 1)
        yield pd.DataFrame({"part": range(PARTS), "counts": [pack(p) for p in np.split(table, PARTS)]})

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": parts["part"][:1], "counts": [pack(sum(unpack(c).astype(np.int64) for c in parts["counts"]))]})

    schema = "part int, counts binary"
    table = np.zeros((PARTS, 2 * SLOTS // PARTS), np.int64)
    for row in tokens.select("token").mapInPandas(tabulate, schema).groupBy("part").applyInPandas(add, schema).collect():
        table[row.part] = unpack(row.counts)
    table = table.ravel()
    shared = tokens.sparkSession.sparkContext.broadcast(table)

    def weigh(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights, hits, trials, seen = learn(shared.value, (c["token"].tolist() for c in _chunks(batches)))
        yield pd.DataFrame({"sums": [np.concatenate([[seen], (weights * seen).ravel(), hits, trials])]})

    sums = tokens.select("token").mapInPandas(weigh, "sums array<double>").select(F.posexplode("sums").alias("i", "value"))
    flat = np.zeros(1 + GATES * (len(ORDERS) + 2 * STEPS))
    for row in sums.groupBy("i").agg(F.sum("value").alias("value")).collect():
        flat[row.i] = row.value
    shared.destroy()
    mixing, hits, trials = np.split(flat[1:], [GATES * len(ORDERS), GATES * (len(ORDERS) + STEPS)])
    return table, combine(mixing.reshape(GATES, len(ORDERS)) / max(1.0, flat[0]), hits, trials)


def most_frequent(vocabulary: DataFrame, most: int = FREQUENT) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes in rising order, counts and chances of the most frequent tokens, at most ``most`` of them.

    Tokens are taken down to a count at which they still fit; counts are told
    apart by an eighth of a doubling.
    """
    level = F.floor(F.log2(F.col("n") + 1) * 8).cast("int")
    room, least = most, None
    for row in vocabulary.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        room -= row["count"]
        if room < 0:
            break
        least = row.level

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({c: [rows[c].to_numpy().tobytes()] for c in rows})

    chosen = vocabulary.filter(level >= least) if least is not None else vocabulary.limit(0)
    packed = chosen.select("hash", "n", "chance").mapInPandas(pack, "hash binary, n binary, chance binary").collect()
    hashes, counts, chances = (
        np.frombuffer(b"".join(row[c] for row in packed), kind)
        for c, kind in (("hash", np.int64), ("n", np.int64), ("chance", np.float64))
    )
    order = np.argsort(hashes)
    return hashes[order], counts[order], chances[order]


def score(docs: DataFrame, training: Column, key: str = "doc_id", text: str = "text", in_memory: int = TOKENS_IN_MEMORY) -> DataFrame:
    """Log10 probability of every whole text under a model learned from the rows where ``training`` is true.

    Returns one row per input row: the key, ``n_tokens`` (words and the end),
    ``n_known`` (tokens that occur in training texts), ``train_tokens`` (all
    tokens of these), ``base_score`` (by token frequencies with one added to
    each count), ``score`` (by the model) and ``bits_per_byte`` (the same, per
    byte of the spelled tokens). A null text is empty: its end is its only
    token. Rows may share a key, and the key may be null. Up to ``in_memory``
    training tokens, word sequences are looked up in memory; scores don't depend on it.
    """
    # Keys travel as strings, since pandas rounds large numbers beside a null.
    rows = docs.select(F.col(key).cast("string").alias("k"), F.col(text).alias("text"), F.coalesce(training, F.lit(False)).alias("trains"))
    counted = save(count_tokens(rows, "text", "trains"), "vocabulary")
    total, distinct = counted.filter("n > 0").agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    table, weights = fit(counted.filter("n > 0"))
    session = docs.sparkSession.sparkContext
    model = session.broadcast((table_odds(table), weights))

    def rate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in _chunks(batches):
            n, chance = chunk["n"].to_numpy(), spelling(*model.value, chunk["token"].tolist())
            if total:
                chance = (np.maximum(n - DISCOUNT, 0) + DISCOUNT * distinct * chance) / total
            yield pd.DataFrame({"hash": chunk["hash"], "n": n, "chance": chance})

    vocabulary = save(counted.select("hash", "token", "n").mapInPandas(rate, "hash long, n long, chance double"), "token-chances")
    model.destroy()
    frequent = session.broadcast(most_frequent(vocabulary))
    sequences = session.broadcast(count_sequences(rows.filter("trains"), "text", total)) if total <= in_memory else None
    base = float(np.log10(total + distinct + 1))

    def look_up(texts: Texts, answers: pd.DataFrame | None = None) -> list[pd.DataFrame]:
        known, counts, chances = frequent.value
        bases = np.log10(counts + 1.0) - base
        owner = np.repeat(np.arange(len(texts.lengths)), texts.lengths)
        times, place = earlier(texts.which, owner)
        hashes = texts.distinct[texts.which]
        found_sequences = sequences.value if answers is None else read_answers(answers, hashes, place)
        ahead, rest = from_context(found_sequences, hashes, owner, place, texts.trains[owner])
        at = np.searchsorted(known, texts.distinct.view(np.int64))
        found = np.append(known, 0)[at] == texts.distinct.view(np.int64)
        found &= at < len(known)
        at, found = at[texts.which], found[texts.which]
        at, by = at[found], owner[found]
        chance = ahead[found] + rest[found] * (MEMORY * chances[at] + times[found]) / (MEMORY + place[found])
        n_texts = len(texts.lengths)
        summed = pd.DataFrame({
            "row": texts.row, "k": texts.k, "n_bytes": texts.n_bytes, "n_tokens": texts.lengths,
            "n_known": np.bincount(by, counts[at] > 0, n_texts).astype(np.int64),
            "base_score": np.bincount(by, bases[at], n_texts), "score": np.bincount(by, np.log10(chance), n_texts),
        })
        rare = {"hash": hashes.view(np.int64), "times": times, "place": place, "ahead": ahead, "rest": rest}
        rare = {"row": texts.row[owner[~found]], "k": None} | {c: values[~found] for c, values in rare.items()}
        return [frame.reindex(columns=columns) for frame in (summed, pd.DataFrame(rare))]

    def look_up_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield from look_up(read_texts(batch))

    def look_up_block(block: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        whole = {c: "Int64" for c in columns if c not in types}  # stay exact beside nulls
        return pd.concat([frame.astype(whole) for frame in look_up(unpack_texts(block), answers)])

    columns = ["row", "k", "n_bytes", "n_tokens", "n_known", "base_score", "score", "hash", "times", "place", "ahead", "rest"]
    types = {"k": "string"} | dict.fromkeys(["base_score", "score", "ahead", "rest"], "double")
    schema = ", ".join(f"{c} {types.get(c, 'long')}" for c in columns)
    numbered = rows.select(F.monotonically_increasing_id().alias("row"), "k", "text", "trains")
    if sequences:
        found = save(numbered.mapInPandas(look_up_batches, schema), "looked-up")
        sequences.destroy()
    else:
        size = rows.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
        blocks = block_texts(numbered).repartition("block")
        answers = answer_sequences(blocks, 1 + size // BLOCK_BYTES)
        both = blocks.groupBy("block").cogroup(answers.groupBy("block"))
        found = save(both.applyInPandas(look_up_block, schema), "looked-up")
    frequent.destroy()
    chance = F.col("ahead") + F.col("rest") * (F.col("chance") * MEMORY + F.col("times")) / (F.col("place") + MEMORY)
    rare = (
        found.filter("hash is not null").select("row", "hash", "times", "place", "ahead", "rest").join(vocabulary, "hash").groupBy("row").agg(
            F.sum((F.col("n") > 0).cast("long")).alias("known"), F.sum(F.log10(F.col("n") + 1) - base).alias("base"),
            F.sum(F.log10(chance)).alias("own"),
        )
    )
    zero = F.lit(0)
    summed = found.filter("hash is null").drop("hash", "times", "place", "ahead", "rest").join(rare, "row", "left")
    return summed.select(
        F.col("k").cast(docs.schema[key].dataType).alias(key), "n_tokens", (F.col("n_known") + F.coalesce("known", zero)).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base_score") + F.coalesce("base", zero)).alias("base_score"),
        (F.col("score") + F.coalesce("own", zero)).alias("score"), "n_bytes",
    ).withColumn("bits_per_byte", F.col("score") * float(-np.log2(10)) / F.col("n_bytes")).drop("n_bytes")
