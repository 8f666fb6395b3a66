"""Byte-level BPE encoding and decoding with a published rank file.

A text is split by the vocabulary's split pattern.  The pieces of several texts that are not known yet are
encoded together: those of equal length form the rows of an array, and each step joins, in every row, the two
neighbours that the vocabulary merges first.

A long piece is encoded alone, by taking the longest vocabulary entry at each position from a trie over its
bytes, and stepping back to a shorter entry where two neighbours could not stand next to each other after the
vocabulary's merges.  Whether two ids may be neighbours is worked out once and remembered, so this takes time in
proportion to the piece and yields exactly the ids that applying the merges in rank order yields.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property, lru_cache
from hashlib import sha256
from itertools import chain

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property, which \s means in the split pattern.
SPACES = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
SPLIT_PATTERN = (
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACES}\p{{L}}\p{{N}}]+"
    rf"|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"
)
SHORT = 32  # bytes of a piece that is encoded together with others
TOGETHER = 1 << 20  # characters of the texts whose pieces are looked up together
# Bounds a worker's memory.
REMEMBERED, REMEMBERED_PAIRS = 100_000, 300_000
_START = (1 << 20) - 1  # stands for the start of a piece, before its first id
_NONE = np.iinfo(np.intc).max  # stands for the result of two neighbours that no merge joins


def _portions(texts: Iterable[str]) -> Iterator[list[str]]:
    """The texts in lists of about ``TOGETHER`` characters."""
    portion, size = [], 0
    for text in texts:
        portion.append(text)
        size += len(text)
        if size >= TOGETHER:
            yield portion
            portion, size = [], 0
    if portion:
        yield portion


class ByteBpe:
    """Encoder and decoder for one rank file (base64 token and rank per line)."""

    def __init__(self, lines: Sequence[str]) -> None:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in lines if line.strip())}
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(SPLIT_PATTERN)
        self.known: dict[str, bytes] = {}  # ids of pieces, as packed 32-bit numbers
        self.byte_ids = np.array([ranks[bytes((byte,))] for byte in range(256)], dtype=np.intc)
        pairs = {ranks[token[:n]] << 20 | ranks[token[n:]]: rank for token, rank in ranks.items()
                 for n in range(1, len(token)) if token[:n] in ranks and token[n:] in ranks}
        keys = np.fromiter(pairs, np.int64, len(pairs))
        order = keys.argsort()
        self.pairs = np.append(keys[order], np.iinfo(np.int64).max)
        self.merges = np.append(np.fromiter(pairs.values(), np.intc, len(pairs))[order], np.intc(_NONE))
        self.neighbours: dict[int, bool] = {}
        self.next_after: dict[int, int] = {}

    @cached_property
    def ids(self) -> dict[str, int]:
        """Ids by their bytes as Latin-1 text, so that the trie, which holds text, sees one character per byte."""
        return {token.decode("latin-1"): rank for token, rank in self.ranks.items()}

    @cached_property
    def trie(self) -> ahocorasick.Automaton:
        trie = ahocorasick.Automaton()
        for token, rank in self.ids.items():
            trie.add_word(token, rank)
        trie.make_automaton()
        return trie

    @cached_property
    def shorter(self) -> dict[int, int]:
        return {rank: self._prefix(token) for token, rank in self.ids.items()}

    def _prefix(self, token: str) -> int:
        """The longest entry that ``token`` starts with, other than itself; -1 if there is none."""
        return next((self.ids[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ids), -1)

    def merged(self, data: bytes) -> list[int]:
        """Ids from applying the merges in rank order: slow, for short byte strings."""
        parts = [data[i:i + 1] for i in range(len(data))]
        while len(parts) > 1:
            ranks = [self.ranks.get(a + b, len(self.ranks)) for a, b in zip(parts, parts[1:])]
            best = min(ranks)
            if best == len(self.ranks):
                break
            at = ranks.index(best)
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[p] for p in parts]

    def compatible(self, left: int, right: int) -> bool:
        """Whether the merges leave ``left`` and ``right`` side by side."""
        known = self.neighbours.get(left << 20 | right)
        if known is None:
            if len(self.neighbours) >= REMEMBERED_PAIRS:
                self.neighbours.clear()
            known = self.merged(self.tokens[left] + self.tokens[right]) == [left, right]
            self.neighbours[left << 20 | right] = known
        return known

    def _first_fitting(self, last: int, token: int) -> int:
        """``token``, or the longest entry it starts with that may follow ``last``; -1 if none may."""
        found = token
        while found >= 0 and last != _START and not self.compatible(last, found):
            found = self.shorter[found]
        if len(self.next_after) >= REMEMBERED_PAIRS:
            self.next_after.clear()
        self.next_after[last << 20 | token] = found
        return found

    def _encode_long(self, data: bytes) -> bytes:
        """Ids of one piece that is no vocabulary entry, as packed 32-bit numbers."""
        piece = data.decode("latin-1")
        next_after, tokens, longest = self.next_after, self.tokens, self.trie.iter_long
        most = max(map(len, tokens.values()))
        found: list[int] = []
        closed: set[int] = set()
        last, at, size = _START, 0, len(piece)
        token = next(longest(piece[:most]))[1]
        while True:
            fitting = next_after.get(last << 20 | token)
            if fitting is None:
                fitting = self._first_fitting(last, token)
            if closed:
                while fitting >= 0 and at + len(tokens[fitting]) in closed:
                    token = self.shorter[fitting]
                    fitting = -1 if token < 0 else self._first_fitting(last, token)
            if fitting >= 0:
                found.append(fitting)
                last = fitting
                at += len(tokens[last])
                if at == size:
                    return array("i", found).tobytes()
                token = next(longest(piece[at:at + most]))[1]
            else:
                # Nothing can follow here: a shorter entry before this position has to be taken.
                closed.add(at)
                token = found.pop()
                at -= len(tokens[token])
                last = found[-1] if found else _START

    def _merge_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The id that each two neighbours are merged into, which is also the merge's rank."""
        keys = left.astype(np.int64) << 20 | right
        at = self.pairs.searchsorted(keys)
        return np.where(self.pairs[at] == keys, self.merges[at], np.intc(_NONE))

    def _encode_rows(self, data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Applies the merges in rank order to each row of bytes; yields numbers of rows and their ids, row by row."""
        rows, ids = np.arange(len(data)), self.byte_ids[data]
        merges = self._merge_of(ids[:, :-1], ids[:, 1:])
        while ids.shape[1] > 1 and len(rows):
            at = merges.argmin(axis=1)
            best = merges[np.arange(len(rows)), at]
            ended = best == _NONE
            if ended.any():
                yield rows[ended], ids[ended]
                rows, ids, merges, at, best = (values[~ended] for values in (rows, ids, merges, at, best))
            # Every other row gets shorter by one, so that all keep the same length.
            each, size = np.arange(len(rows)), ids.shape[1]
            ids[each, at] = best
            ids = ids[np.arange(size) != at[:, None] + 1].reshape(len(rows), size - 1)
            merges = merges[np.arange(size - 1) != at[:, None]].reshape(len(rows), size - 2)
            before, after = np.flatnonzero(at > 0), np.flatnonzero(at < size - 2)
            merges[before, at[before] - 1] = self._merge_of(ids[before, at[before] - 1], best[before])
            merges[after, at[after]] = self._merge_of(best[after], ids[after, at[after] + 1])
        yield rows, ids

    def _learn(self, pieces: Iterable[str]) -> None:
        """Adds the ids of matches of the split pattern to ``known``."""
        same_length = defaultdict(list)
        for piece in pieces:
            data = piece.encode()
            token = self.ranks.get(data)
            if token is not None:
                self.known[piece] = array("i", (token,)).tobytes()
            elif len(data) > SHORT:
                self.known[piece] = self._encode_long(data)
            else:
                same_length[len(data)].append(piece)
        for length, group in same_length.items():
            data = np.frombuffer("".join(group).encode(), dtype=np.uint8).reshape(-1, length)
            for rows, ids in self._encode_rows(data):
                packed, size = ids.tobytes(), ids.itemsize * ids.shape[1]
                for i, row in enumerate(rows.tolist()):
                    self.known[group[row]] = packed[i * size:(i + 1) * size]

    def encode_all(self, texts: Iterable[str]) -> Iterator[np.ndarray]:
        """Ids of each whole text, without special tokens."""
        for portion in _portions(texts):
            pieces = [self.split.findall(text) for text in portion]
            new = set(chain.from_iterable(pieces)).difference(self.known)
            self._learn(new)
            for found in pieces:
                yield np.frombuffer(b"".join(map(self.known.__getitem__, found)), dtype=np.intc)
            if len(self.known) >= REMEMBERED:
                self.known.clear()
            else:
                for piece in new:
                    if len(piece) > SHORT:
                        del self.known[piece]

    def encode(self, text: str) -> np.ndarray:
        """Ids of a whole text, without special tokens."""
        return next(self.encode_all([text]))

    def decode(self, ids: Sequence[int]) -> bytes:
        """The bytes that ``ids`` stand for."""
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def _codec(lines: tuple[str, ...]) -> ByteBpe:
    return ByteBpe(lines)


def _shared_ranks(spark: SparkSession, ranks_path: str):
    """The rank file (one line per vocabulary entry, so of fixed size) for all workers."""
    return spark.sparkContext.broadcast(tuple(row[0] for row in spark.read.text(ranks_path).collect()))


def with_token_ids(docs: DataFrame, ranks_path: str, text_column: str = "text", name: str = "ids") -> DataFrame:
    """``docs`` with the token ids of its whole text in an array column ``name`` (it replaces one so named).

    A NULL text is taken as empty and has no ids.
    """
    lines = _shared_ranks(docs.sparkSession, ranks_path)

    def encode(texts: pa.Array) -> pa.Array:
        codec = _codec(lines.value)
        ids = list(codec.encode_all(text.as_py() or "" for text in texts))
        ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, np.concatenate(ids) if ids else np.zeros(0, dtype=np.int32))

    # Declared nondeterministic so that the optimizer never repeats it for each use of its result.
    encoded = F.arrow_udf(encode, "array<int>").asNondeterministic()
    return docs.withColumn(name, encoded(F.col(text_column)))


def with_decoded(docs: DataFrame, ranks_path: str, ids_column: str = "ids", name: str = "decoded") -> DataFrame:
    """``docs`` with the bytes of its token ids in a binary column ``name``; NULL ids give no bytes."""
    lines = _shared_ranks(docs.sparkSession, ranks_path)

    @F.pandas_udf("binary")
    def decode(ids: pd.Series) -> pd.Series:
        codec = _codec(lines.value)
        return pd.Series([b"" if row is None else codec.decode(row.tolist()) for row in ids], dtype=object)

    return docs.withColumn(name, decode(F.col(ids_column)))


def token_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Per row: ``doc_id``, ``n_tokens`` and SHA-256 digests of the ids (decimal, joined by a space) and of the
    bytes they decode to, to compare two tokenizations without shipping them."""
    lines = _shared_ranks(docs.sparkSession, ranks_path)

    def digest(texts: pd.Series) -> pd.DataFrame:
        codec, rows = _codec(lines.value), []
        for found in codec.encode_all(text or "" for text in texts):
            ids = found.tolist()
            written = " ".join(map(str, ids)).encode()
            rows.append((len(ids), sha256(written).hexdigest(), sha256(codec.decode(ids)).hexdigest()))
        return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    digests = F.pandas_udf(digest, "n_tokens long, ids_sha256 string, decoded_sha256 string")
    return docs.select("doc_id", digests("text").alias("digests")).select("doc_id", "digests.*")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """:func:`token_digests` of all documents, by the rank file in the folder that ``TOKENIZER_DIR`` names."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return token_digests(spark.read.parquet(f"{folder}/documents.parquet"), ranks)
