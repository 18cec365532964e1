"""Exact byte-level BPE in linear time, and its inverse.

A text is split by the tokenizer's pattern and each piece is encoded on its own.  Bytes are mapped
to the 256 Latin-1 characters, so that an Aho-Corasick automaton over the vocabulary finds every
token at every position of a piece in one pass.  Encoding then walks the piece, taking the longest
token first.  A sequence of tokens is what the merges would produce exactly when every two
neighbours are what the merges would produce for their joined bytes; that test is remembered per
pair.  Where no token fits after the last one, the walk steps back and never returns to that place.
"""

from __future__ import annotations

import base64
import functools
import re
import struct
from collections.abc import Callable, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How the rank files' tokenizers split a text into pieces.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Pieces and words whose ids are remembered, about 50 MB in each Python worker.
MOST_KNOWN = 250_000
BETWEEN_SPACES = re.compile(r"(?:\s|^) (?:\s|$)").search


def read_ranks(path: str) -> list[bytes]:
    """Token bytes by id from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    tokens = [b""] * (1 + max(int(rank) for _, rank in pairs))
    for token, rank in pairs:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


def _remember(known: dict, key, value, most: int) -> None:
    """Keep what was worked out, starting afresh when ``most`` entries are held; long texts aren't kept."""
    if len(known) >= most:
        known.clear()
    if not isinstance(key, str) or len(key) <= 64:
        known[key] = value


class Codec:
    """Encoder and decoder for one vocabulary and split pattern."""

    def __init__(self, tokens: Sequence[bytes], split: str = SPLIT):
        self.tokens = list(tokens)
        self.ranks = {t: i for i, t in enumerate(self.tokens) if t}
        self.pieces = regex.compile(split).findall
        self.found = ahocorasick.Automaton()
        for token, i in self.ranks.items():
            self.found.add_word(token.decode("latin-1"), i)
        self.found.make_automaton()
        self.lengths = [len(t) for t in self.tokens]
        #: For each token the longest other token that it starts with, or -1.
        self.shorter = [
            next((self.ranks[t[:n]] for n in range(len(t) - 1, 0, -1) if t[:n] in self.ranks), -1) for t in self.tokens
        ]
        self.pairs: dict[int, bool] = {}
        self.known: dict[str, bytes] = {}

    def merged(self, data: bytes) -> list[int]:
        """The ids that merging the lowest-ranked neighbours again and again gives."""
        ranks, none = self.ranks, len(self.tokens)
        parts = [data[i : i + 1] for i in range(len(data))]
        joined = [ranks.get(a + b, none) for a, b in zip(parts, parts[1:])]
        while joined and (least := min(joined)) < none:
            at = joined.index(least)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del joined[at]
            if at:
                joined[at - 1] = ranks.get(parts[at - 1] + parts[at], none)
            if at < len(joined):
                joined[at] = ranks.get(parts[at] + parts[at + 1], none)
        return [ranks[p] for p in parts]

    def compatible(self, left: int, right: int) -> bool:
        """Whether the merges leave the two tokens as they are when one follows the other."""
        pair = left << 32 | right
        fits = self.pairs.get(pair)
        if fits is None:
            fits = self.merged(self.tokens[left] + self.tokens[right]) == [left, right]
            _remember(self.pairs, pair, fits, 250_000)
        return fits

    def encode_piece(self, piece: bytes) -> list[int]:
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        lengths, shorter, pairs = self.lengths, self.shorter, self.pairs
        size = len(piece)
        longest = [-1] * size
        for end, token in self.found.iter(piece.decode("latin-1")):
            longest[end + 1 - lengths[token]] = token  # ends ascend, so the longest stays
        taken: list[int] = []
        closed = bytearray(size + 1)
        at, token, last = 0, longest[0], -1
        while at < size:
            while token >= 0:
                end = at + lengths[token]
                if not closed[end]:
                    if last < 0:
                        break
                    fits = pairs.get(last << 32 | token)
                    if fits or fits is None and self.compatible(last, token):
                        break
                token = shorter[token]
            if token >= 0:
                taken.append(token)
                at, last = end, token
                token = longest[at] if at < size else -1
            else:
                closed[at] = 1
                token = taken.pop()
                at -= lengths[token]
                token = shorter[token]
                last = taken[-1] if taken else -1
        return taken

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian unsigned 32-bit integers."""
        # The pattern starts a piece at a space that has a visible character on either side, so words
        # with their leading space can be looked up before the pattern is applied.
        if BETWEEN_SPACES(text):
            return self._ids(text)
        first, *words = text.split(" ")
        known = self.known
        out = [self._ids(first)]
        for word in words:
            word = " " + word
            ids = known.get(word)
            out.append(self._new_word(word) if ids is None else ids)
        return b"".join(out)

    def _ids(self, part: str) -> bytes:
        known = self.known
        return b"".join([known.get(piece) or self._new_piece(piece) for piece in self.pieces(part)])

    def _new_piece(self, piece: str) -> bytes:
        tokens = self.encode_piece(piece.encode())
        ids = struct.pack(f"<{len(tokens)}I", *tokens)
        _remember(self.known, piece, ids, MOST_KNOWN)
        return ids

    def _new_word(self, word: str) -> bytes:
        ids = self._ids(word)
        _remember(self.known, word, ids, MOST_KNOWN)
        return ids

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


class LibraryEncoder:
    """The tokenizer library's own encoder, for when ids are needed fast and not the way back.

    It can't take white space much longer than ``LONG_SPACE``; texts with such a run go through ``Codec``.
    """

    LONG_SPACE = 200_000

    def __init__(self, tokens: Sequence[bytes], split: str = SPLIT):
        ranks = {t: i for i, t in enumerate(tokens)}
        self.tokens, self.split = tokens, split
        self.library = tiktoken.Encoding("ids", pat_str=split, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.has_long_space = re.compile(rf"\s{{{self.LONG_SPACE}}}").search

    @functools.cached_property
    def codec(self) -> Codec:
        return Codec(self.tokens, self.split)

    def __call__(self, text: str) -> list[int]:
        if len(text) >= self.LONG_SPACE and self.has_long_space(text):
            return np.frombuffer(self.codec.encode(text), "<u4").tolist()
        return self.library(text)


@functools.lru_cache(maxsize=2)
def _codec(tokens: tuple[bytes, ...], split: str) -> Codec:
    return Codec(tokens, split)


def _in_parts(values: pa.Array, use: Callable) -> pa.Array:
    """``use`` of each value as binary; few values at a time are held as Python objects."""
    starts = range(0, max(1, len(values)), 128)
    return pa.concat_arrays([pa.array([use(v) for v in values[i : i + 128].to_pylist()], pa.binary()) for i in starts])


class Tokenizer:
    """Column functions for a vocabulary, which is read once and sent to the executors (it is of fixed size)."""

    def __init__(self, spark, path: str, split: str = SPLIT):
        shared = spark.sparkContext.broadcast(tuple(read_ranks(path)))

        @F.arrow_udf("binary")
        def encode(texts: pa.Array) -> pa.Array:
            codec = _codec(shared.value, split)
            return _in_parts(texts, lambda t: codec.encode(t or ""))

        @F.arrow_udf("binary")
        def decode(ids: pa.Array) -> pa.Array:
            codec = _codec(shared.value, split)
            return _in_parts(ids, lambda i: codec.decode(i or b""))

        # The ids are used more than once; this keeps Spark from encoding again for each use.
        self._encode, self._decode = encode.asNondeterministic(), decode

    def encode(self, text: Column | str) -> Column:
        """Ids as little-endian unsigned 32-bit integers; no bytes for a null or empty text."""
        return self._encode(text)

    def decode(self, ids: Column | str) -> Column:
        """The UTF-8 bytes that the ids stand for; no bytes for null."""
        return self._decode(ids)


def encode_documents(docs: DataFrame, path: str, text_col: str = "text", ids_col: str = "token_ids") -> DataFrame:
    """The documents with their token ids in ``ids_col``, which replaces a column of that name.

    Whole texts are encoded; a null or empty text has no ids.  Rows and other columns are unchanged.
    """
    return docs.withColumn(ids_col, Tokenizer(docs.sparkSession, path).encode(F.col(text_col)))
