"""Pack tokenised documents into sequences of a fixed length by best-fit decreasing.

A document longer than a sequence is first cut into full sequences. Pieces
that remain are placed from the longest to the shortest, each into the open
sequence with the least room that still holds it. A segment tree indexed by
remaining room finds that sequence.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermolake.llm.tokens import word_tokens

#: Tokens that a task packs at a time; bounds its memory.
BLOCK_TOKENS = 8_388_608
#: Copies of a document that a block puts into different sequences.
MOST_APART = 8


class OpenSequences:
    """Open sequences by remaining room, with the tightest fit found in logarithmic time."""

    def __init__(self, length: int):
        self.leaves = 1 << length.bit_length()
        self.any = bytearray(2 * self.leaves)
        self.by_room: list[list[int]] = [[] for _ in range(length + 1)]

    def add(self, sequence: int, room: int) -> None:
        self.by_room[room].append(sequence)
        node = room + self.leaves
        while node and not self.any[node]:
            self.any[node] = 1
            node >>= 1

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove and return the sequence with the least room of at least ``least``, and that room."""
        node = least + self.leaves
        while not self.any[node]:
            while node & 1:  # the last child: go on from its parent's right neighbour
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.any[2 * node])
        room = node - self.leaves
        sequence = self.by_room[room].pop()
        if not self.by_room[room]:
            while node and not (node < self.leaves and (self.any[2 * node] or self.any[2 * node + 1])):
                self.any[node] = 0
                node >>= 1
        return sequence, room


def best_fit(lengths: list[int], size: int, owners: list | None = None) -> tuple[list[int], list[int]]:
    """Sequence and offset of every piece; ``lengths`` are at most ``size``.

    Pieces with the same owner get different sequences, so that copies of a
    document don't follow each other. Owners of None or of more than
    MOST_APART pieces are not kept apart.
    """
    sequences, offsets = [0] * len(lengths), [0] * len(lengths)
    opened, rooms = 0, OpenSequences(size)
    shared = Counter(owner for owner, length in zip(owners or [], lengths) if length < size and owner is not None)
    used: dict = {owner: [] for owner, pieces in shared.items() if 1 < pieces <= MOST_APART}
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        taken = used.get(owners[i]) if used else None
        found, passed = rooms.take(lengths[i]), []
        while taken and found and found[0] in taken:
            passed.append(found)
            found = rooms.take(lengths[i])
        for sequence, room in passed:
            rooms.add(sequence, room)
        if found is None:
            found, opened = (opened, size), opened + 1
        sequences[i], room = found
        if taken is not None:
            taken.append(sequences[i])
        offsets[i] = size - room
        if room > lengths[i]:
            rooms.add(sequences[i], room - lengths[i])
    return sequences, offsets


def pack(
    docs: DataFrame, tokenizer_file: str, key: str = "doc_id", text: str = "text",
    sequence_tokens: int = 4096, end_id: int = 2, block_tokens: int = BLOCK_TOKENS,
) -> DataFrame:
    """Cut every document into pieces and give each piece a place in a sequence.

    Each text is encoded without special tokens and closed with ``end_id``; a
    null or empty text is the end token alone. One row per piece: the key,
    ``start`` (tokens of the document before it), ``length``, ``tokens``
    (little-endian unsigned 32-bit ids), ``doc_tokens``, ``sequence_id`` and
    ``offset``. Every task packs its own documents in blocks, so nothing is
    shuffled; only the last sequences of a block are left part empty. Rows that
    share a key are put into different sequences, up to MOST_APART in a block.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    end = np.array([end_id], "<u4").tobytes()
    key_type = docs.schema[key].dataType.simpleString()

    def place(block: list[tuple], first: int, kind: pa.DataType) -> tuple[pa.RecordBatch, int]:
        pieces = [
            (doc, start, ids[4 * start : 4 * (start + sequence_tokens)], len(ids) // 4)
            for doc, ids in block
            for start in range(0, len(ids) // 4, sequence_tokens)
        ]
        docs_, starts, tokens, totals = map(list, zip(*pieces))
        lengths = [len(ids) // 4 for ids in tokens]
        sequences, offsets = best_fit(lengths, sequence_tokens, docs_)
        columns = {
            key: pa.array(docs_, kind), "start": starts, "length": lengths, "tokens": pa.array(tokens, pa.binary()),
            "doc_tokens": totals, "sequence_id": [first + s for s in sequences], "offset": offsets,
        }
        return pa.RecordBatch.from_pydict(columns), first + max(sequences) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokens(shared.value)
        first = TaskContext.get().partitionId() << 40
        block: list[tuple] = []
        held = 0
        for batch in batches:
            for doc, ids in zip(batch["k"].to_pylist(), encoder.all_ids(value.as_py() for value in batch["t"])):
                block.append((doc, ids + end))
                held += len(block[-1][1]) // 4
                if held >= block_tokens:
                    packed, first = place(block, first, batch["k"].type)
                    yield packed
                    block, held = [], 0
        if block:
            yield place(block, first, batch["k"].type)[0]

    return docs.select(F.col(key).alias("k"), F.col(text).alias("t")).mapInArrow(
        run, f"`{key}` {key_type}, start long, length long, tokens binary, doc_tokens long, sequence_id long, offset long"
    )
