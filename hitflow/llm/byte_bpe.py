"""Byte-level BPE encoding and decoding with a given vocabulary.

A text is split into pre-tokens, and each is merged on its own: always the pair
with the lowest rank, the leftmost first. All new pre-tokens of a batch are laid
out as one linked list of tokens. Pairs wait in one bucket per rank, a two-level
bitmap finds the lowest filled bucket, and its positions are merged together;
entries whose pair has changed since are skipped. The work follows the number of
bytes, also when a pre-token has no white space for megabytes. Pre-tokens recur,
so each task keeps the ids of those it has seen, and drops them at its end.
"""

from __future__ import annotations

import base64
import functools
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from hitflow.llm.task_memory import returns_memory

# The split pattern that belongs to the rank files of this vocabulary family.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEPT_PIECES = 100_000
BATCH_CHARACTERS = 1_000_000
WORD_BITS = 256
NO_PAIR = np.iinfo(np.int32).max


class RankQueue:
    """Arrays of positions by rank. ``words`` has a bit for each rank whose
    bucket is filled, ``summary`` a bit for each word that is not 0."""

    def __init__(self, ranks: int):
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.words = [0] * (ranks // WORD_BITS + 1)
        self.summary = 0

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        real = ranks != NO_PAIR
        ranks, positions = ranks[real], positions[real]
        if not len(ranks):
            return
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        starts = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
        for rank, a, b in zip(ranks[starts[:-1]].tolist(), starts, starts[1:]):
            bucket = self.buckets.get(rank)
            if bucket is not None:
                bucket.append(positions[a:b])
                continue
            self.buckets[rank] = [positions[a:b]]
            word = rank // WORD_BITS
            self.words[word] |= 1 << rank % WORD_BITS
            self.summary |= 1 << word

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest rank and its positions in ascending order."""
        word = (self.summary & -self.summary).bit_length() - 1
        filled = self.words[word]
        lowest = filled & -filled
        self.words[word] = filled ^ lowest
        if filled == lowest:
            self.summary &= self.summary - 1
        rank = word * WORD_BITS + lowest.bit_length() - 1
        bucket = self.buckets.pop(rank)
        return rank, np.unique(np.concatenate(bucket)) if len(bucket) > 1 else bucket[0]


class Vocabulary:
    """Ranks of byte strings, read from the content of a rank file: a base64
    token and its rank on each line. Every single byte must be a token."""

    def __init__(self, content: bytes):
        lines = (line.split() for line in content.splitlines() if line.strip())
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.size = max(self.ranks.values()) + 1
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        pairs = sorted((self.ranks[t[:k]] * self.size + self.ranks[t[k:]], rank)
                       for t, rank in self.ranks.items() for k in range(1, len(t))
                       if t[:k] in self.ranks and t[k:] in self.ranks)
        self.pairs, self.merged = (np.array(x, np.int64) for x in zip(*pairs))
        # Unicode's own white space, which leaves out the separators 1C to 1F.
        self.split = regex.compile(PATTERN.replace(r"\s", r"\p{White_Space}")
                                   .replace(r"\S", r"\P{White_Space}")).findall
        self.forget()

    def forget(self) -> None:
        """Drops what was kept of earlier pre-tokens."""
        self.numbers: dict[str, int] = defaultdict(count().__next__)
        self.ids = np.zeros(0, np.int32)
        self.ends = np.zeros(1, np.int64)

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left.astype(np.int64) * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        return np.where(self.pairs[at] == keys, self.merged[at], NO_PAIR)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all pieces in a row, and how many each piece has."""
        sizes = np.array([len(p) for p in pieces], np.int64)
        last = np.zeros(sizes.sum() + 1, bool)
        last[np.cumsum(sizes) - 1] = True
        ids = np.append(self.of_byte[np.frombuffer(b"".join(pieces), np.uint8)], 0)
        end = len(ids) - 1
        after, before = np.arange(1, end + 2, dtype=np.int32), np.arange(-1, end, dtype=np.int32)
        ranks = np.full(end + 1, NO_PAIR, np.int32)
        inner = np.flatnonzero(~last[:end])
        ranks[inner] = self._pair_ranks(ids[inner], ids[inner + 1])
        queue, alive = RankQueue(self.size), np.ones(end + 1, bool)
        queue.push(ranks[inner], inner)
        while queue.summary:
            rank, at = queue.pop()
            at = at[ranks[at] == rank]
            if len(at) > 1:
                touches = after[at[:-1]] == at[1:]
                if touches.any():
                    # In a run of overlapping pairs every second one is left.
                    index = np.arange(len(at))
                    run = np.maximum.accumulate(np.where(np.append(True, ~touches), index, 0))
                    at = at[(index - run) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            ids[at], alive[gone], ranks[gone] = rank, False, NO_PAIR
            last[at] = last[gone]
            follow = after[gone]
            after[at], before[follow] = follow, at
            ahead = np.where(last[at], NO_PAIR, self._pair_ranks(ids[at], ids[follow]))
            ranks[at] = ahead
            queue.push(ahead, at)
            back = before[at]
            back = back[back >= 0]
            back = back[~last[back]]
            behind = self._pair_ranks(ids[back], ids[after[back]])
            ranks[back] = behind
            queue.push(behind, back)
        alive[end] = False
        first = np.concatenate(([0], np.cumsum(sizes)))
        return ids[alive], np.diff(np.concatenate(([0], np.cumsum(alive)))[first])

    def encode_all(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Token ids of each text, without special tokens."""
        if len(self.numbers) > KEPT_PIECES:
            self.forget()
        known = len(self.numbers)
        number = self.numbers.__getitem__
        used = [np.fromiter(map(number, self.split(text)), np.int64) for text in texts]
        fresh = [p.encode() for p in list(self.numbers)[known:]]
        if fresh:
            # A pre-token that is itself a token stays whole.
            whole = np.array([self.ranks.get(p, -1) for p in fresh])
            ids, sizes = self.merge([p if w < 0 else b" " for p, w in zip(fresh, whole)])
            ends = np.cumsum(sizes)
            ids[ends[whole >= 0] - 1] = whole[whole >= 0]
            self.ids, self.ends = np.append(self.ids, ids), np.append(self.ends, self.ends[-1] + ends)
        for pieces in used:
            first, sizes = self.ends[pieces], self.ends[pieces + 1] - self.ends[pieces]
            ends = np.cumsum(sizes)
            total = int(ends[-1]) if len(ends) else 0
            yield self.ids[np.repeat(first - ends + sizes, sizes) + np.arange(total)]

    def encode(self, text: str) -> list[int]:
        return next(self.encode_all([text])).tolist()

    def decode(self, ids: list[int]) -> bytes:
        """The bytes that the tokens stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


@functools.lru_cache(maxsize=2)
def _vocabulary(content: bytes) -> Vocabulary:
    return Vocabulary(content)


def encoded(text: Column, rank_file: str) -> Column:
    """A struct (ids, decoded) for a text column: its token ids and the bytes
    they decode to. A null text counts as empty and has no ids. ``rank_file`` is
    read where the query is built and sent to the tasks."""
    with open(rank_file, "rb") as file:
        content = file.read()

    def encode_batch(vocabulary: Vocabulary, texts: pa.Array) -> pa.Array:
        parts, waiting, characters = [], [], 0
        for row, value in enumerate(texts, 1):
            waiting.append(value.as_py() or "")
            characters += len(waiting[-1])
            if characters < BATCH_CHARACTERS and row < len(texts):
                continue
            ids = list(vocabulary.encode_all(waiting))
            ends = np.cumsum([0, *map(len, ids)])
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(ids), pa.int32()))
            decoded = pa.array([vocabulary.decode(own.tolist()) for own in ids], pa.binary())
            parts.append(pa.StructArray.from_arrays([lists, decoded], ["ids", "decoded"]))
            waiting, characters = [], 0
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct(
            [("ids", pa.list_(pa.int32())), ("decoded", pa.binary())]))

    @F.arrow_udf("struct<ids:array<int>,decoded:binary>")
    @returns_memory
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = _vocabulary(content)
        try:
            for texts in batches:
                yield encode_batch(vocabulary, texts)
        finally:
            vocabulary.forget()

    return encode(text)
