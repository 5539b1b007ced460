"""Link documents whose sets of five-word shingles are nearly equal.

Documents with equal sets form a class, and classes are compared by MinHash
signatures of 64 values of 16 bits. Signatures that differ in at most 30
values agree on some block of four values but for one of them, since 30
differences can't put two into each of 16 blocks. So every signature is
listed under each block with each value left out, and all pairs within that
distance meet under some key. Pairs that meet are confirmed on the full sets.

Documents that meet under some key, directly or through others, are a family.
Families are compared in blocks of limited size, each pair of blocks in a task
of its own. A task passes on only those links that connect documents it had
not connected yet, so a group of very many similar documents yields one link
per document, not one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType, LongType, StructType
from xxhash import xxh3_128_digest

from thermolake.llm.components import components
from thermolake.llm.tables import save, sized
from thermolake.llm.words import shingles

VALUES, BLOCKS = 64, 16
WIDTH = VALUES // BLOCKS
#: Two sets with likeness 0.75 differ in 16 values on average, and in more than 30 once in 30,000 times.
MOST_DIFFERENT = 30
_FACTORS = np.random.default_rng(5).integers(1, 2**63, VALUES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BLOCK_SHINGLES = 8192
#: Documents compared in one task, about.
BLOCK_ROWS = 1500
_DESCRIPTION = StructType().add("n_shingles", LongType()).add("content", BinaryType()).add("signature", BinaryType())


def signature(hashes: np.ndarray) -> np.ndarray:
    """16-bit MinHash values of a set of shingle hashes that isn't empty."""
    least = np.full(VALUES, 2**64 - 1, np.uint64)
    for i in range(0, len(hashes), _BLOCK_SHINGLES):
        part = hashes[i : i + _BLOCK_SHINGLES]
        product = part[None, :] * _FACTORS[:, None]
        product ^= product >> np.uint64(32)
        product *= _FACTORS[::-1, None]
        least = np.minimum(least, product.min(axis=1))
    return ((least * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.uint16)


def block_keys(signatures: np.ndarray) -> np.ndarray:
    """Keys of each signature (a row): every block with each one of its values left out."""
    blocks = signatures.reshape(-1, BLOCKS, WIDTH).astype(np.int64)
    keys = []
    for left_out in range(WIDTH):
        key = np.arange(BLOCKS)[None, :] * WIDTH + left_out
        for i in range(WIDTH):
            if i != left_out:
                key = (key << 16) | blocks[:, :, i]
        keys.append(key)
    return np.concatenate(keys, axis=1)


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether two sorted sets have at least ``percent`` of their union in common."""
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= percent * (len(a) + len(b) - common)


@pandas_udf(_DESCRIPTION)
def _describe(texts: pd.Series) -> pd.DataFrame:
    rows = []
    for text in texts:
        found = shingles(text)
        rows.append((len(found), xxh3_128_digest(found.tobytes()), signature(found).tobytes()) if len(found) else (0, None, None))
    return pd.DataFrame(rows, columns=["n_shingles", "content", "signature"])


def _keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        keys = block_keys(np.frombuffer(b"".join(batch["signature"]), np.uint16))
        yield pd.DataFrame({"key": keys.ravel(), "id": np.repeat(batch["id"].to_numpy(), keys.shape[1])})


def new_links(ids: np.ndarray, signatures: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links between similar sets that join two groups not joined before; one for all but the first of each component."""
    links, root = [], np.arange(len(ids))
    for i in range(len(ids)):
        others = i + 1 + np.flatnonzero(root[i + 1 :] != root[i])
        others = others[(signatures[others] != signatures[i]).sum(axis=1) <= MOST_DIFFERENT]
        for j in others:
            if root[j] != root[i] and similar(sets[i], sets[j], percent):
                links.append((ids[i], ids[j]))
                root[root == root[j]] = root[i]
    return links


def _blocks(families: DataFrame) -> DataFrame:
    """Tasks in which each document is compared: ``id`` with ``task`` and ``part``, once for every task.

    Small families share tasks. A large one is dealt to blocks, and every two
    of its blocks meet in one task.
    """
    sizes = save(families.groupBy("component").count(), "family-sizes")
    shared = 1 + (sizes.agg(F.sum("count")).first()[0] or 0) // BLOCK_ROWS
    dealt = families.join(sized(sizes), "component").withColumn("blocks", F.ceil(F.col("count") * 2 / BLOCK_ROWS).cast("int"))
    mine = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: F.least(x, mine) * F.col("blocks") + F.greatest(x, mine))
    small = F.col("blocks") == 1
    return dealt.select(
        "id", F.when(small, -1 - F.pmod(F.xxhash64("component"), F.lit(shared))).otherwise(F.col("component")).alias("task"),
        F.explode(F.when(small, F.array(F.lit(0))).otherwise(pairs)).alias("part"),
    )


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """Component of near-duplicates of every document.

    ``key`` is an integer. Returns one row per input row: the key,
    ``n_shingles``, ``component_id`` (smallest key reachable by links) and
    ``kept`` (whether that is the row itself). Documents without words are
    linked with nothing. A row with a null key has a null component, links
    nothing and is kept. Rows that share a key are one document, which has the
    links of all its texts.
    """
    described = save(
        docs.select(F.col(key).alias("id"), _describe(F.col(text)).alias("d")).select("id", "d.*"), "signatures"
    )
    classes = save(
        described.filter("id is not null and content is not null")
        .groupBy("content").agg(F.min("id").alias("id"), F.first("signature").alias("signature")),
        "classes",
    )
    keys = classes.select("id", "signature").mapInPandas(_keys, "key long, id long")
    shared = save(
        keys.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last").select("key", "first"),
        "shared-keys",
    )
    met = save(keys.join(sized(shared), "key"), "met")

    families = save(components(met.select(F.col("first").alias("a"), F.col("id").alias("b"))), "families")

    @pandas_udf("binary")
    def whole_set(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: shingles(text).tobytes())

    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text")).join(sized(families), "id", "left_semi")
    sets = texts.select("id", whole_set("text").alias("set")).join(classes.select("id", "signature"), "id")

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["id", "set"])
        signatures = np.frombuffer(b"".join(rows["signature"]), np.uint16).reshape(-1, VALUES)
        found = [np.frombuffer(s, np.uint64) for s in rows["set"]]
        return pd.DataFrame(new_links(rows["id"].to_numpy(), signatures, found, percent), columns=["a", "b"])

    links = save(_blocks(families).join(sets, "id").groupBy("task", "part").applyInPandas(compare, "a long, b long"), "similar")

    same = described.join(classes.select("content", F.col("id").alias("class")), "content").select(F.col("class").alias("a"), F.col("id").alias("b"))
    joined = components(links.union(same))
    return (
        described.select("id", "n_shingles")
        .join(joined, "id", "left")
        .select(
            F.col("id").alias(key), "n_shingles", F.coalesce("component", "id").alias("component_id"),
            F.coalesce(F.col("component") == F.col("id"), F.lit(True)).alias("kept"),
        )
    )
