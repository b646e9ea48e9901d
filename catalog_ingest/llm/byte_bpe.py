"""Byte-level BPE: encoding by replaying the ranked merges over a vocabulary of words, and decoding.

A task treats the distinct words of a batch of documents as one corpus and merges them
together: in each round, every word takes its merge of lowest rank, and only the pairs
beside it are looked up again. Very long words, which would need many rounds, go through
an inverted index from merges to positions, taken in rank order. The ids of a text don't
depend on what else is in the batch.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The split pattern that belongs to the published rank files.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KNOWN_WORDS = 100_000  # encodings a worker remembers; older ones are worked out again
LONG_WORD = 100  # bytes
NO_MERGE = np.iinfo(np.int32).max
Ranks = dict[bytes, int]


def read_ranks(path: str) -> Ranks:
    """Token bytes and ranks from a file of lines ``base64 rank``."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def replay_merges(words: Iterable[bytes], ranks: Ranks) -> list[list[int]]:
    """Token ids of each word, all merges applied to all words in rank order."""
    words = list(words)
    tokens: list[bytes] = []
    following: list[int] = []  # next position in the word, -1 at its end
    before: list[int] = []
    word_of: list[int] = []
    starts = []
    for number, word in enumerate(words):
        start = len(tokens)
        starts.append(start)
        tokens += [word[i:i + 1] for i in range(len(word))]
        word_of += [number] * len(word)
        following += [*range(start + 1, start + len(word)), -1] if word else []
        before += [-1, *range(start, start + len(word) - 1)] if word else []
    index: dict[int, list[int]] = {}  # rank of a merge -> positions where its pair starts
    for i, after in enumerate(following):
        if after >= 0 and (rank := ranks.get(tokens[i] + tokens[after])) is not None:
            index.setdefault(rank, []).append(i)
    todo = list(index)
    heapq.heapify(todo)
    while todo:
        rank = heapq.heappop(todo)
        waiting: set[int] = set()  # words in which a merge of lower rank has come up
        again = []
        for i in sorted(index.pop(rank, ())):
            after = following[i]
            if after < 0 or not tokens[i] or ranks.get(tokens[i] + tokens[after]) != rank:
                continue
            if word_of[i] in waiting:
                again.append(i)
                continue
            tokens[i] += tokens[after]
            tokens[after] = b""
            following[i] = following[after]
            following[after] = -1
            if following[i] >= 0:
                before[following[i]] = i
            for left in (before[i], i):
                if left >= 0 and following[left] >= 0:
                    new = ranks.get(tokens[left] + tokens[following[left]])
                    if new is not None:
                        if new not in index:
                            heapq.heappush(todo, new)
                        index.setdefault(new, []).append(left)
                        if new < rank:
                            waiting.add(word_of[i])
        if again:
            if rank not in index:
                heapq.heappush(todo, rank)
            index.setdefault(rank, []).extend(again)
    out = []
    for start, word in zip(starts, words):
        ids, i = [], start if word else -1
        while i >= 0:
            ids.append(ranks[tokens[i]])
            i = following[i]
        out.append(ids)
    return out


class MergeTable:
    """Merges by the numbers of the two tokens they join."""

    def __init__(self, ranks: Ranks):
        self.width = max(ranks.values()) + 1
        merges = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    merges[left * self.width + right] = rank
        self.pairs = np.array(sorted(merges), np.int64)
        self.merged = np.array([merges[pair] for pair in self.pairs.tolist()], np.int32)
        self.single = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair, ``NO_MERGE`` if there is none."""
        pair = left.astype(np.int64) * self.width + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.merged[at], NO_MERGE)

    def tokens(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all words, one after the other, and how many each word has."""
        token = self.single[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        rank = np.full(len(token), NO_MERGE, np.int32)  # of the pair that starts at each token

        def look_up(at: np.ndarray) -> None:
            at = at[(at >= 0) & (at < len(token) - 1)]
            same = word[at] == word[at + 1]
            rank[at] = NO_MERGE
            rank[at[same]] = self.rank(token[at[same]], token[at[same] + 1])

        look_up(np.arange(len(token)))
        done = []
        while len(token):
            start = np.flatnonzero(np.diff(word, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, start), np.diff(start, append=len(token)))
            left = lowest < NO_MERGE
            done.append((token[~left], word[~left]))
            token, word, rank, lowest = token[left], word[left], rank[left], lowest[left]
            found = np.flatnonzero(rank == lowest)
            found = found[np.diff(word[found], prepend=-1) > 0]  # the leftmost of equal merges
            token[found] = rank[found]
            kept = np.ones(len(token), bool)
            kept[found + 1] = False
            token, word, rank = token[kept], word[kept], rank[kept]
            at = found - np.arange(len(found))
            rank[at[at == len(token) - 1]] = NO_MERGE
            look_up(np.concatenate([at - 1, at]))
        token, word = (np.concatenate(parts) for parts in zip(*done)) if done else (token, word)
        return token[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))


class Encoder:
    """Encodes texts, remembering the words seen."""

    def __init__(self, ranks: Ranks):
        self.ranks, self.known = ranks, {}
        self.merges = MergeTable(ranks)
        self.split = regex.compile(SPLIT_PATTERN).findall

    def encode(self, texts: Iterable[str | None]) -> list[bytes | None]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        pieces = [self.split(text or "") for text in texts]
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        new = list({word for words in pieces for word in words} - self.known.keys())
        raw = [word.encode("utf-8", "surrogatepass") for word in new]
        self.known.update((word, np.array([self.ranks[data]], "<u4").tobytes())  # a token needs no merges
                          for word, data in zip(new, raw) if data in self.ranks)
        short, long = ([(word, data) for word, data in zip(new, raw)
                        if data not in self.ranks and (len(data) > LONG_WORD) == is_long] for is_long in (False, True))
        ids, sizes = self.merges.tokens([data for _, data in short])
        packed, ends = ids.astype("<u4").tobytes(), (4 * np.cumsum(sizes)).tolist()
        for (word, _), start, end in zip(short, [0, *ends], ends):
            self.known[word] = packed[start:end]
        for (word, _), merged in zip(long, replay_merges((data for _, data in long), self.ranks)):
            self.known[word] = np.array(merged, "<u4").tobytes()
        return [b"".join(map(self.known.__getitem__, words)) for words in pieces]


_encoders: dict[str, Encoder] = {}


def _shared_ranks(spark: SparkSession, path: str):
    """The rank file, read once and sent to all executors (a few MB, whatever the corpus), with its key."""
    ranks = read_ranks(path)
    return spark.sparkContext.broadcast(ranks), hashlib.sha256(b"\n".join(sorted(ranks, key=ranks.get))).hexdigest()


def encode_texts(docs: DataFrame, ranks_path: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """``docs`` with the token ids of the whole text, packed as little-endian unsigned 32-bit integers.

    Null and empty texts have no ids (an empty value). Special tokens are
    ordinary text. Rows, other columns and their order within a row stay.
    """
    ranks, key = _shared_ranks(docs.sparkSession, ranks_path)

    @F.pandas_udf("binary")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        if key not in _encoders:
            _encoders.clear()
            _encoders[key] = Encoder(ranks.value)
        for batch in texts:
            yield pd.Series([x for i in range(0, len(batch), 500) for x in _encoders[key].encode(batch[i:i + 500])],
                            dtype=object)

    return docs.withColumn(ids_col, encode(text_col))


def decode_ids(docs: DataFrame, ranks_path: str, ids_col: str = "token_ids", bytes_col: str = "decoded") -> DataFrame:
    """``docs`` with the bytes that the packed ids stand for; null ids give null."""
    ranks, _ = _shared_ranks(docs.sparkSession, ranks_path)

    @F.pandas_udf("binary")
    def decode(packed: Iterator[pd.Series]) -> Iterator[pd.Series]:
        token = {rank: text for text, rank in ranks.value.items()}.__getitem__
        for batch in packed:
            yield pd.Series([None if ids is None else b"".join(map(token, np.frombuffer(ids, "<u4").tolist()))
                             for ids in batch], dtype=object)

    return docs.withColumn(bytes_col, decode(ids_col))
