"""SentencePiece ids with the place of each piece in the original text, and the way back to text.

A text is normalised first: at each place the longest prefix that the model's compiled character map
knows is replaced, and every character of the result remembers where in the text it came from.  The
model cuts the normalised text into pieces, whose lengths then lead back to the bytes of the original
text.  So a piece keeps its place even where characters were replaced, joined or dropped.
"""

from __future__ import annotations

import functools
import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from ordersmith.llm.batches import limit_batches

SPACE = "▁"
UNKNOWN, CONTROL, USER_DEFINED, BYTE = 2, 3, 4, 6
ENCODED = "struct<ids: array<int>, cuts: array<int>>"


def read_character_map(compiled: bytes) -> dict[str, str]:
    """What each character sequence is replaced by, from a model's compiled character map.

    The map is a double-array trie of 32-bit units over the sequences' bytes, after its size in bytes,
    followed by the replacements, each ended by a zero byte.  In a unit, bits 0 to 7 are the label, bit
    8 says that a sequence ends here, and bits 10 and up (times 256 if bit 9 is set) lead to the next.
    """
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units, texts = np.frombuffer(compiled[4 : 4 + size], "<u4").astype(np.int64), compiled[4 + size :]
    labels = np.arange(1, 256)
    found, todo = {}, [(b"", 0)]
    while todo:
        key, at = todo.pop()
        unit = int(units[at])
        start = at ^ (unit >> 10 << (8 if unit >> 9 & 1 else 0))
        if unit >> 8 & 1:
            begin = int(units[start]) & 0x7FFFFFFF
            found[key.decode()] = texts[begin : texts.index(0, begin)].decode()
        ways = start ^ labels
        known = ways < len(units)
        known[known] = units[ways[known]] & 0x800000FF == labels[known]
        todo += [(key + bytes([c]), int(w)) for c, w in zip(labels[known].tolist(), ways[known].tolist())]
    return found


class Normaliser:
    """Replaces characters and white space as a model asks, and keeps the source of each character."""

    def __init__(self, spec, space_last: bool = False):
        self.map = read_character_map(spec.precompiled_charsmap)
        self.prefix, self.squeeze, self.escape = spec.add_dummy_prefix, spec.remove_extra_whitespaces, spec.escape_whitespaces
        self.space_last = space_last
        self.longest = max(map(len, self.map), default=0)
        # Replaced sequences begin with one of these characters, or pairs of characters.
        alone = {k for k in self.map if len(k) == 1}
        pairs: dict[str, set[str]] = {}
        for k in self.map:
            if len(k) > 1:
                pairs.setdefault(k[1], set()).add(k[0])
        ways = [self._any(alone)] * bool(alone) + [f"{self._any(firsts)}{re.escape(c)}" for c, firsts in sorted(pairs.items())]
        self.next = re.compile("|".join(ways)).search if ways else lambda text, at: None

    @staticmethod
    def _any(characters: set[str]) -> str:
        return "[" + "".join(map(re.escape, sorted(characters))) + "]"

    def replaced(self, text: str) -> tuple[str, np.ndarray]:
        """The text after the character map, and for each character of it and the end the index of its source."""
        out, source, at = [], [], 0
        while (near := self.next(text, at)) is not None:
            begin = near.start()
            most = min(self.longest, len(text) - begin)
            size = next((n for n in range(most, 0, -1) if text[begin : begin + n] in self.map), 0)
            new = self.map[text[begin : begin + size]] if size else text[begin]
            out += [text[at:begin], new]
            source += [np.arange(at, begin), np.full(len(new), begin)]
            at = begin + max(size, 1)
        out.append(text[at:])
        source.append(np.arange(at, len(text) + 1))
        return "".join(out), np.concatenate(source)

    def __call__(self, text: str) -> tuple[str, np.ndarray]:
        """The normalised text, and for each character of it and the end the index of its source."""
        text, source = self.replaced(text) if self.map else (text, np.arange(len(text) + 1))
        if self.squeeze and text:
            code = np.frombuffer(text.encode("utf-32-le"), "<u4")
            blank = code == 32
            keep = ~blank | np.append(False, ~blank[:-1])
            last = np.flatnonzero(~blank & ~(self.escape & (code == ord(SPACE))))
            end = last[-1] + 1 if len(last) else int(np.argmax(keep))
            keep[end:] = False
            text, source = code[keep].tobytes().decode("utf-32-le"), np.append(source[:-1][keep], source[end])
        if not text:
            return "", source[-1:]
        if self.prefix:
            text = text + " " if self.space_last else " " + text
            source = np.append(source, source[-1]) if self.space_last else np.append(source[0], source)
        return text.replace(" ", SPACE) if self.escape else text, source


class PieceCodec:
    """Encoder and decoder for one SentencePiece model, which must encode unknown characters as bytes."""

    def __init__(self, model: bytes):
        proto = ModelProto.FromString(model)
        kinds = np.array([p.type for p in proto.pieces])
        if not proto.trainer_spec.byte_fallback or (kinds == USER_DEFINED).any():
            raise ValueError("the model must encode unknown characters as bytes and have no user-defined pieces")
        spec = proto.normalizer_spec
        self.normalised = Normaliser(spec, proto.trainer_spec.treat_whitespace_as_suffix)
        self.drops_space = spec.add_dummy_prefix or spec.remove_extra_whitespaces
        # Texts reach the model normalised, so it must take them as they are.
        spec.precompiled_charsmap, spec.name = b"", "identity"
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = spec.escape_whitespaces = False
        self.model = SentencePieceProcessor(model_proto=proto.SerializeToString())
        byte = [int(p.piece[1:-1], 16) if p.type == BYTE else -1 for p in proto.pieces]
        #: The byte that a piece stands for, or -1.
        self.byte = np.array(byte)
        self.inner = (self.byte >= 0x80) & (self.byte < 0xC0)
        self.sizes = np.array([1 if b >= 0 else len(p.piece) for p, b in zip(proto.pieces, byte)])
        #: The bytes that each piece stands for.
        self.data = [
            bytes([b]) if b >= 0 else b"" if p.type == CONTROL else proto.trainer_spec.unk_surface.encode() if p.type == UNKNOWN
            else p.piece.replace(SPACE, " ").encode()
            for p, b in zip(proto.pieces, byte)
        ]

    def ids(self, text: str) -> np.ndarray:
        return self.model.encode(self.normalised(text)[0], return_type="numpy").astype(np.int64)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids, and where pieces begin and end: piece i is bytes ``cuts[i]`` to ``cuts[i + 1]`` of the text.

        Of a character without a piece, the last byte's id has its place, and those before it have none.
        """
        normal, source = self.normalised(text)
        ids = self.model.encode(normal, return_type="numpy")
        sizes = self.sizes[ids]
        if len(ids) > 1:
            sizes[:-1][(self.byte[ids[:-1]] >= 0x80) & self.inner[ids[1:]]] = 0
        at = source[np.append(0, np.cumsum(sizes))]
        if len(text) != len(data := text.encode()):
            begins = np.flatnonzero((np.frombuffer(data, np.uint8) & 0xC0) != 0x80)
            at = np.append(begins, len(data))[at]
        return ids, at.astype(np.int32)

    def decode(self, ids: list[int]) -> str:
        """The text that the ids stand for, without the space that encoding puts before a text."""
        data = b"".join(map(self.data.__getitem__, ids))
        spaced = int(self.drops_space and data[:1] == b" " and self.byte[next(i for i in ids if self.data[i])] < 0)
        try:
            return data[spaced:].decode()
        except UnicodeDecodeError:  # each byte that belongs to no character gives one replacement character
            text = data[spaced:].decode(errors="surrogateescape")
            return re.sub("[\udc80-\udcff]", "�", text)


@functools.lru_cache(maxsize=1)
def _codec(model: bytes) -> PieceCodec:
    return PieceCodec(model)


def as_lists(values: list[np.ndarray]) -> pa.Array:
    """One list of integers for each array."""
    ends = np.array([0, *accumulate(map(len, values))], np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.empty(0, np.int32), *values]).astype(np.int32)))


class Pieces:
    """Column functions for a SentencePiece model, which is read once and sent to the executors (it is of fixed size)."""

    def __init__(self, spark: SparkSession, path: str):
        limit_batches(spark)
        with open(path, "rb") as file:
            shared = spark.sparkContext.broadcast(file.read())

        @F.arrow_udf(ENCODED)
        def encode(texts: pa.Array) -> pa.Array:
            codec = _codec(shared.value)
            found = [codec.encode(t.as_py() or "") for t in texts]
            return pa.StructArray.from_arrays([as_lists([f[0] for f in found]), as_lists([f[1] for f in found])], names=["ids", "cuts"])

        @F.arrow_udf("string")
        def decode(ids: pa.Array) -> pa.Array:
            codec = _codec(shared.value)
            return pa.array([codec.decode(i.as_py() or []) for i in ids], pa.string())

        # The ids are used more than once; this keeps Spark from encoding again for each use.
        self._encode, self._decode = encode.asNondeterministic(), decode

    def encode(self, text: Column | str) -> Column:
        """``ids`` and ``cuts``, the byte offsets between pieces; a null or empty text has no ids and the cut 0."""
        return self._encode(text)

    def decode(self, ids: Column | str) -> Column:
        """The text that the ids stand for; empty for null."""
        return self._decode(ids)
