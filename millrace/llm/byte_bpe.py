"""Byte-level BPE encoding and decoding of text columns.

The distinct pieces of a batch are encoded together: pieces of one length form the rows
of a matrix of token ids, and in each round every row merges its leftmost pair of lowest
rank.  Pair ranks come from a hash table held in two numpy arrays; a merge drops one cell
from each row, so the matrix is compacted by one column a round, and finished rows leave it.
"""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from millrace.llm.arrow import offsets_of, ragged_positions, slices_by_bytes

# The split pattern published with the byte-level rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NO_RANK = np.int32(2**31 - 1)
CACHED_PIECES = 100_000


def load_ranks(path: str) -> bytes:
    """The content of a rank file: one base64 token and its rank per line."""
    with open(path, "rb") as file:
        return file.read()


class PairTable:
    """Ranks of mergeable token pairs in an open-addressing hash table."""

    def __init__(self, pairs: np.ndarray, ranks: np.ndarray):
        bits = max(4, int(len(pairs) * 2).bit_length())
        self.mask = (1 << bits) - 1
        self.shift = np.uint64(64 - bits)
        self.keys = np.full(1 << bits, -1, dtype=np.int64)
        self.ranks = np.full(1 << bits, NO_RANK, dtype=np.int32)
        slots, todo = self._slot(pairs), np.arange(len(pairs))
        while len(todo):
            at = slots[todo]
            free = self.keys[at] == -1
            self.keys[at[free]] = pairs[todo[free]]  # of several pairs for one slot the last stays
            placed = self.keys[at] == pairs[todo]
            self.ranks[at[placed]] = ranks[todo[placed]]
            todo = todo[~placed]
            slots[todo] = (slots[todo] + 1) & self.mask

    def _slot(self, pairs: np.ndarray) -> np.ndarray:
        return ((pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = (left.astype(np.int64) << 32) | right.astype(np.int64)
        flat = pairs.ravel()
        slots = self._slot(flat)
        out = self.ranks[slots]
        keys = self.keys[slots]
        miss = np.flatnonzero((keys != flat) & (keys != -1))
        out[keys != flat] = NO_RANK
        while len(miss):
            slots[miss] = (slots[miss] + 1) & self.mask
            keys = self.keys[slots[miss]]
            hit = keys == flat[miss]
            out[miss[hit]] = self.ranks[slots[miss[hit]]]
            miss = miss[~hit & (keys != -1)]
        return out.reshape(pairs.shape)


class ByteBpe:
    """Encoder and decoder for one rank file."""

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        self.split = regex.compile(pattern).findall
        self.ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, rank_file.splitlines()) if t}
        self.byte_ids = np.array([self.ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        left, right, rank = [], [], []
        for token, r in self.ranks.items():
            for cut in range(1, len(token)):
                a, b = self.ranks.get(token[:cut]), self.ranks.get(token[cut:])
                if a is not None and b is not None:
                    left.append(a)
                    right.append(b)
                    rank.append(r)
        pairs = (np.array(left, dtype=np.int64) << 32) | np.array(right, dtype=np.int64)
        self.pairs = PairTable(pairs, np.array(rank, dtype=np.int32))
        size = max(self.ranks.values()) + 1
        by_id = [b""] * size
        for token, r in self.ranks.items():
            by_id[r] = token
        self.token_bytes = np.frombuffer(b"".join(by_id), dtype=np.uint8)
        self.token_sizes = np.array([len(t) for t in by_id], dtype=np.int64)
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes
        self._forget()

    def _forget(self) -> None:
        self.codes: dict[str, int] = {}
        self.starts = self.sizes = np.zeros(0, dtype=np.int64)
        self.ids = np.zeros(0, dtype=np.int32)

    def merge(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all pieces in one array, and the number of tokens of each piece."""
        whole: list[tuple[int, int]] = []
        by_size: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            rank = self.ranks.get(piece)
            if rank is not None:
                whole.append((i, rank))
            else:
                by_size.setdefault(len(piece), []).append(i)
        # Finished rows of one width, as piece numbers and a matrix of their ids.
        finished = []
        if whole:
            rows, ids = np.array(whole, dtype=np.int64).T
            finished.append((rows, ids.astype(np.int32)[:, None]))
        for size, members in by_size.items():
            step = max(1, (1 << 18) // size)
            for k in range(0, len(members), step):
                part = members[k:k + step]
                data = np.frombuffer(b"".join([pieces[i] for i in part]), dtype=np.uint8)
                self._merge_rows(self.byte_ids[data].reshape(len(part), size), np.array(part), finished)
        sizes = np.zeros(len(pieces), dtype=np.int64)
        for rows, ids in finished:
            sizes[rows] = ids.shape[1]
        starts = np.cumsum(sizes) - sizes
        out = np.empty(int(sizes.sum()), dtype=np.int32)
        for rows, ids in finished:
            out[starts[rows][:, None] + np.arange(ids.shape[1])] = ids
        return out, sizes

    def _merge_rows(self, ids: np.ndarray, rows: np.ndarray, finished: list) -> None:
        ranks = self.pairs.rank(ids[:, :-1], ids[:, 1:])
        while len(rows):
            at = ranks.argmin(axis=1) if ranks.shape[1] else np.zeros(len(rows), dtype=np.int64)
            every = np.arange(len(rows))
            best = ranks[every, at] if ranks.shape[1] else np.full(len(rows), NO_RANK)
            done = best == NO_RANK
            if done.any():
                finished.append((rows[done], ids[done]))
                going = ~done
                ids, ranks, rows, at, best = ids[going], ranks[going], rows[going], at[going], best[going]
                every = np.arange(len(rows))
                if not len(rows):
                    return
            ids[every, at] = best
            keep = np.ones(ids.shape, dtype=bool)
            keep[every, at + 1] = False
            ids = ids[keep].reshape(len(rows), -1)
            # The merged pair's own rank goes; those of the pairs beside it are looked up again.
            keep = np.ones(ranks.shape, dtype=bool)
            keep[every, at] = False
            ranks = ranks[keep].reshape(len(rows), -1)
            left, right = np.flatnonzero(at > 0), np.flatnonzero(at < ranks.shape[1])
            ranks[left, at[left] - 1] = self.pairs.rank(ids[left, at[left] - 1], ids[left, at[left]])
            ranks[right, at[right]] = self.pairs.rank(ids[right, at[right]], ids[right, at[right] + 1])

    def _learn(self, pieces: list[str]) -> None:
        """Encode the pieces not met before and remember them."""
        if len(self.codes) > CACHED_PIECES:
            self._forget()
        new = [piece for piece in set(pieces) if piece not in self.codes]
        if not new:
            return
        merged, sizes = self.merge([p.encode("utf-8") for p in new])
        self.codes.update(zip(new, range(len(self.codes), len(self.codes) + len(new))))
        self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.ids = np.concatenate([self.ids, merged])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and the number of tokens of each text."""
        pieces: list[str] = []
        ends = []
        for text in texts:
            if text:
                pieces += self.split(text)
            ends.append(len(pieces))
        if not pieces:
            return np.zeros(0, dtype=np.int32), np.zeros(len(texts), dtype=np.int64)
        self._learn(pieces)
        codes = np.fromiter(map(self.codes.__getitem__, pieces), dtype=np.int64, count=len(pieces))
        sizes = self.sizes[codes]
        upto = np.concatenate([[0], np.cumsum(sizes)])[[0, *ends]]
        return self.ids[ragged_positions(self.starts[codes], sizes)], np.diff(upto)

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all tokens in one array, and the number of bytes of each token."""
        sizes = self.token_sizes[ids]
        return self.token_bytes[ragged_positions(self.token_starts[ids], sizes)], sizes


@lru_cache(maxsize=2)
def _codec(rank_file: bytes, pattern: str) -> ByteBpe:
    return ByteBpe(rank_file, pattern)


def encode(spark: SparkSession, text: Column, rank_file: bytes, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of a text column as an ``array<int>`` column.

    Each match of ``pattern`` is encoded by itself, without special tokens.  A null or
    empty text gives an empty array.  The rank file travels as a broadcast; its size is
    that of the vocabulary and does not depend on the data.
    """
    shared = spark.sparkContext.broadcast(rank_file)

    def run(texts: pa.Array) -> pa.Array:
        codec = _codec(shared.value, pattern)
        parts = []
        for a, b in slices_by_bytes(texts, 1 << 20):
            ids, sizes = codec.encode(texts.slice(a, b - a).to_pylist())
            parts.append(pa.ListArray.from_arrays(pa.array(offsets_of(sizes)), pa.array(ids)))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "array<int>")(text)


def decode(spark: SparkSession, ids: Column, rank_file: bytes) -> Column:
    """The bytes that a column of token ids stands for (null: empty).

    Bytes rather than a string, because token ids need not end at a character's end.
    """
    shared = spark.sparkContext.broadcast(rank_file)

    def run(lists: pa.Array) -> pa.Array:
        codec = _codec(shared.value, SPLIT_PATTERN)
        out: list[bytes] = []
        step = 100
        for k in range(0, len(lists), step):
            part = lists.slice(k, step).fill_null([])
            counts = np.asarray(part.value_lengths(), dtype=np.int64)
            data, sizes = codec.decode(np.asarray(part.flatten(), dtype=np.int64))
            ends = np.concatenate([[0], np.cumsum(sizes)])[np.concatenate([[0], np.cumsum(counts)])].tolist()
            whole = data.tobytes()
            out += [whole[a:b] for a, b in zip(ends[:-1], ends[1:])]
        return pa.array(out, pa.binary())

    run.__annotations__ = {"lists": pa.Array, "return": pa.Array}
    return F.arrow_udf(run, "binary")(ids)
