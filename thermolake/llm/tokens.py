"""Token ids and counts of whole texts by a word tokenizer.

For a tokenizer that drops white space, never joins words across it and treats
capitals as small letters, the tokens of a text are the tokens of its words one after another. So each word
is encoded once and then looked up. Texts that hold one of the tokenizer's
added tokens go through the tokenizer as a whole, since such tokens are found
before words are.
"""

from __future__ import annotations

import struct
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from tokenizers import Tokenizer

#: Words that a task's counter or cache holds before it is thinned.
MOST_CACHED = 250_000
#: Characters of texts that are encoded at a time; bounds memory, apart from that of one longer text.
PART_CHARS = 4_000_000
PUNCTUATION = b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"


def words(text: str | None) -> list[bytes]:
    """Words of a text, in order; those of ASCII characters alone are in lower case.

    Others stay as written, since a capital can join a combining mark in another way than its small letter.
    """
    if not text:
        return []
    if text.isascii():
        return text.encode().lower().split()
    return [word.lower() if word.isascii() else word for word in text.encode().split()]


class Spelling(dict):
    """What a tokenizer hands to its model for a letter inside a word, by code point; for ``str.translate``.

    Characters that don't simply continue a word, or that change with their neighbours, give a space.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.normalizer, self.splitter = tokenizer.normalizer, tokenizer.pre_tokenizer

    def __missing__(self, code: int) -> str:
        letter = chr(code)
        plain = self.normalizer.normalize_str(f"a{letter}a") if self.normalizer else f"a{letter}a"
        parts = [part for part, _ in self.splitter.pre_tokenize_str(plain)] if self.splitter else [plain]
        joins = letter.isalpha() and plain == f"a{letter.lower()}a" and len(parts) == 1
        self[code] = parts[0][1:-1] if joins and parts[0][0] == parts[0][-1] == "a" else " "
        return self[code]


class WordTokens(dict):
    """Token ids of words as little-endian unsigned 32-bit integers, encoded when first asked for.

    When the cache is full, the words used since it was last full are kept aside, and older ones go.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.model, self.spelling = self.tokenizer.model, Spelling(self.tokenizer)
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.older: dict[bytes, bytes] = {}
        self.apart: dict[str, bool] = {}
        #: Whether punctuation after letters is a token of its own, so that both can be looked up.
        self.splits = all(self.encode("word" + mark) == self.encode("word") + self.encode(mark) for mark in (".", ",)", "!!", "*&$"))

    def encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode_word(self, word: str) -> bytes:
        """Ids of one word. Letters alone go straight to the model, which saves most of the tokenizer's time."""
        spelled = word.translate(self.spelling)
        if " " in spelled or not unicodedata.is_normalized("NFC", word):
            return self.encode(word)
        ids = [token.id for token in self.model.tokenize(spelled)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def stands_apart(self, stem: bytes) -> bool:
        """Whether the tokenizer separates punctuation from this stem.

        It does after letters and digits. Quotes, emoji or vowel signs form one run with the punctuation
        after them, and so do letters that it first rewrites to end in such a sign.
        """
        if stem[-1:].isalnum():
            return True
        last = stem.decode()[-1]
        if last not in self.apart:
            normalizer, splitter = self.tokenizer.normalizer, self.tokenizer.pre_tokenizer
            plain = normalizer.normalize_str(last) if normalizer else last
            runs = splitter.pre_tokenize_str(plain + ".") if splitter else []
            self.apart[last] = bool(runs) and runs[-1][1] == (len(plain), len(plain) + 1)
        return self.apart[last]

    def __missing__(self, word: bytes) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            stem = word.rstrip(PUNCTUATION) if self.splits else word
            if stem and stem != word and self.stands_apart(stem):
                ids = self[stem] + self[word[len(stem) :]]
            else:
                ids = self.encode_word(word.decode())
        if len(self) >= MOST_CACHED:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids

    def plain(self, text: str) -> bool:
        """Whether the text may be encoded word by word."""
        lowered = text.lower()
        return not any(token.lower() in lowered for token in self.added)

    def text_ids(self, text: str | None) -> bytes:
        """Ids of a whole text; null is an empty text."""
        return self.part_ids([text])[0]

    def all_ids(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """Ids of every text, in order."""
        part: list[str | None] = []
        chars = 0
        for text in texts:
            part.append(text)
            chars += len(text or "")
            if chars >= PART_CHARS:
                yield from self.part_ids(part)
                part, chars = [], 0
        if part:
            yield from self.part_ids(part)

    def part_ids(self, texts: list[str | None]) -> list[bytes]:
        """Ids of texts that fit in memory together; each of their distinct words is looked up once."""
        whole = {i: self.encode(text) for i, text in enumerate(texts) if text and not self.plain(text)}
        by_word = pa.array(["" if i in whole else text or "" for i, text in enumerate(texts)], pa.large_string())
        split = pc.ascii_split_whitespace(by_word)
        found = split.flatten().dictionary_encode()
        distinct = found.dictionary.cast(pa.large_binary()).to_pylist()
        ids = [self[word.lower() if word.isascii() else word] for word in distinct]

        sizes = np.array([len(i) // 4 for i in ids], np.int64)
        places = found.indices.to_numpy()
        counts = sizes[places]
        ends = np.append(0, np.cumsum(counts))
        # Where each token of the texts stands among the ids of the distinct words.
        source = np.repeat((np.cumsum(sizes) - sizes)[places] - ends[:-1], counts)
        source += np.arange(len(source))
        tokens = np.frombuffer(b"".join(ids), "<u4")[source]
        bounds = ends[split.offsets.to_numpy()]
        return [whole[i] if i in whole else tokens[bounds[i] : bounds[i + 1]].tobytes() for i in range(len(texts))]


@lru_cache(maxsize=2)
def word_tokens(definition: str) -> WordTokens:
    """One cache per tokenizer and Python worker; ``definition`` is the tokenizer's JSON text."""
    return WordTokens(definition)


def frequent_words(docs: DataFrame, text: str = "text", per_task: int = 4096, most: int = 65_536) -> list[bytes]:
    """The most frequent words over all texts, at most ``most`` of them.

    Each task counts its own words and passes on its ``per_task`` most frequent
    ones, so words are never shuffled one by one. The choice affects speed only.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for value in batch[text]:
                seen.update(words(value))
                if len(seen) > MOST_CACHED:
                    seen = Counter(dict(seen.most_common(MOST_CACHED // 4)))
        top = seen.most_common(per_task)
        yield pd.DataFrame({"word": [w for w, _ in top], "n": [n for _, n in top]})

    counted = docs.select(text).mapInPandas(count, "word binary, n long")
    top = counted.groupBy("word").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "word").limit(most)
    return [bytes(row.word) for row in top.collect()]


def token_counter(docs: DataFrame, tokenizer_file: str, text: str = "text") -> Column:
    """A column with the number of tokens in ``text``, without begin, end or padding tokens.

    Lengths of the corpus's frequent words are broadcast as one table. Other
    words are encoded where they occur and kept in the worker's cache. A null
    text counts as empty.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    encoder = WordTokens(definition)
    lengths = {word: len(encoder[word]) // 4 for word in frequent_words(docs, text)}
    shared = docs.sparkSession.sparkContext.broadcast((definition, lengths))

    @pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        definition, frequent = shared.value
        encoder = word_tokens(definition)

        def length(value: str | None) -> int:
            if not value:
                return 0
            if not encoder.plain(value):
                return len(encoder.encode(value)) // 4
            found = list(map(frequent.get, tokens := words(value)))
            rare = [word for word, n in zip(tokens, found) if n is None]
            return sum(filter(None, found)) + sum(map(len, map(encoder.__getitem__, rare))) // 4

        return texts.map(length, na_action=None).astype("int64")

    return count(F.col(text))
