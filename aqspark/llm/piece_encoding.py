"""SentencePiece encoding that keeps where in the text each piece comes from.

A model rewrites text before it looks for pieces: its compiled character map
replaces the longest prefix it knows at each place, and white space is joined
or marked.  The rewriting is done here, for all characters of a text at once,
and records the source byte of every rewritten one.  Pieces are then sought by
the library in the rewritten text, and their lengths project them back to byte
spans of the original.
"""

from __future__ import annotations

import re
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from aqspark.llm.text_arrays import text_chunks, with_columns

#: The library's mark for a space.
MARK = "▁"
#: Kinds of pieces in a model.
_UNKNOWN, _USER_DEFINED, _BYTE = 2, 4, 6


class CharacterMap:
    """The compiled map: a double-array trie of prefixes, then what they
    become, as texts that end in a zero byte."""

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled, "<u4", size // 4, 4)
        self.texts = compiled[4 + size:]

    def _children(self, unit: np.ndarray) -> np.ndarray:
        return (unit >> np.uint32(10)) << ((unit & np.uint32(512)) >> np.uint32(6))

    def longest(self, data: np.ndarray) -> list[tuple[int, int, bytes]]:
        """(start, length, replacement) of the longest known prefix at every
        character of ``data`` that has one."""
        start = np.flatnonzero((data & 0xC0) != 0x80)
        length, text_at = np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
        node = np.full(len(start), self._children(self.units[:1])[0], np.uint32)
        alive, depth = np.arange(len(start)), 0
        while len(alive := alive[start[alive] + depth < len(data)]):
            byte = data[start[alive] + depth].astype(np.uint32)
            child = node[alive] ^ byte
            unit = self.units[child]
            known = (unit & np.uint32(0x800000FF)) == byte
            alive, child, unit = alive[known], child[known], unit[known]
            node[alive] = child ^ self._children(unit)
            ends = alive[(unit >> np.uint32(8)) & np.uint32(1) == 1]
            depth += 1
            length[ends] = depth
            text_at[ends] = self.units[node[ends]] & np.uint32(0x7FFFFFFF)
        return [(int(start[i]), int(length[i]), self.texts[text_at[i]:self.texts.index(b"\0", text_at[i])])
                for i in np.flatnonzero(length)]


class PieceEncoder:
    """Pieces of texts under one model, with their source spans."""

    def __init__(self, model: bytes):
        proto = ModelProto.FromString(model)
        spec = proto.normalizer_spec
        self.characters = CharacterMap(spec.precompiled_charsmap) if spec.precompiled_charsmap else None
        self.joins_spaces, self.adds_space = spec.remove_extra_whitespaces, spec.add_dummy_prefix
        self.space = MARK if spec.escape_whitespaces else " "
        self.space_last = proto.trainer_spec.treat_whitespace_as_suffix
        fixed = sorted((p.piece for p in proto.pieces if p.type == _USER_DEFINED), key=len, reverse=True)
        self.fixed = re.compile(f"(?=({'|'.join(map(re.escape, fixed))}))".encode()) if fixed else None
        self.unknown = [i for i, p in enumerate(proto.pieces) if p.type == _UNKNOWN]
        self.sizes = np.array([len(p.piece.encode()) for p in proto.pieces])
        self.bytes = np.array([int(p.piece[1:-1], 16) if p.type == _BYTE else -1 for p in proto.pieces])
        # The library finds the pieces, in text that is rewritten already.
        spec.precompiled_charsmap, spec.name = b"", "identity"
        spec.add_dummy_prefix = spec.remove_extra_whitespaces = spec.escape_whitespaces = False
        proto.trainer_spec.treat_whitespace_as_suffix = False
        self.pieces = SentencePieceProcessor(model_proto=proto.SerializeToString())

    def _replaced(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Text after the character map, and the source byte of each byte."""
        data = np.frombuffer(text, np.uint8)
        found = {start: (length, new) for start, length, new in self.characters.longest(data)} \
            if self.characters else {}
        if self.fixed:
            found |= {m.start(): (len(m[1]), m[1]) for m in self.fixed.finditer(text)}
        at, out, source = 0, [], []
        for start in sorted(found):
            if start >= at:
                length, new = found[start]
                out += text[at:start], new
                source += np.arange(at, start), np.full(len(new), start)
                at = start + length
        source += [np.arange(at, len(text) + 1)]
        return np.frombuffer(b"".join([*out, text[at:]]), np.uint8), np.concatenate(source)

    def rewrite(self, text: str) -> tuple[str, np.ndarray]:
        """The text in which pieces are sought, and for each of its bytes, and
        its end, the byte of ``text`` that it comes from."""
        data, source = self._replaced(text.encode())
        is_space = data == 0x20
        if self.joins_spaces:
            keep = ~is_space | np.concatenate(([False], ~is_space[:-1]))[:len(data)]
            if keep.any() and is_space[last := np.flatnonzero(keep)[-1]]:
                keep[last] = False
                source = np.append(source[:-1], source[last])
            data, is_space, source = data[keep], is_space[keep], source[np.append(keep, True)]
        if not len(data):
            return "", np.zeros(1, np.int64)
        width = len(self.space.encode())
        source = np.repeat(source, np.append(np.where(is_space, width, 1), 1))
        new = data.tobytes().decode().replace(" ", self.space)
        if self.adds_space:
            added = np.full(width, source[-1 if self.space_last else 0])
            new, source = ((new + self.space, np.concatenate((source[:-1], added, source[-1:]))) if self.space_last
                           else (self.space + new, np.concatenate((added, source))))
        return new, source

    def _sizes(self, ids: np.ndarray, new: str) -> np.ndarray:
        """Bytes of the rewritten text that each piece covers; of the byte
        pieces of one character, the last covers it all."""
        if np.isin(ids, self.unknown).any():
            return np.array([len(p.encode()) for p in self.pieces.encode(new, out_type=str)])
        byte = self.bytes[ids]
        sizes = np.where(byte < 0, self.sizes[ids], 0)
        for width, least, most in ((1, 0, 0x7F), (2, 0xC0, 0xDF), (3, 0xE0, 0xEF), (4, 0xF0, 0xFF)):
            sizes[np.flatnonzero((byte >= least) & (byte <= most)) + width - 1] = width
        return sizes

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(ids, starts, ends) of the pieces of each text; the spans are bytes."""
        rewritten, out = [self.rewrite(t) for t in texts], []
        for (new, source), ids in zip(rewritten, self.pieces.encode([r[0] for r in rewritten], num_threads=1),
                                      strict=True):
            ids = np.array(ids, np.int32)
            bounds = source[np.concatenate(([0], np.cumsum(self._sizes(ids, new))))]
            out.append((ids, bounds[:-1], bounds[1:]))
        return out


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


@lru_cache(maxsize=2)
def _processor(model: bytes) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_proto=model)


def read_model(path: str) -> bytes:
    """A model file, read where the job starts and sent to its tasks."""
    with open(path, "rb") as file:
        return file.read()


_ADDED = "piece_ids array<int>, piece_starts array<long>, piece_ends array<long>"


def encode_pieces(docs: DataFrame, model: bytes, text_col: str = "text") -> DataFrame:
    """``docs`` with the ids that the library gives each text, and the UTF-8
    byte span of the text that each piece stands for.

    A NULL or empty text has no pieces.  A piece that stands for nothing, such
    as a space put before the text, has an empty span; so have all but the last
    byte piece of a character.  Columns of ``docs`` named like the result are
    replaced.
    """
    added = [c.split()[0] for c in _ADDED.split(", ")]
    rest = [c for c in docs.columns if c not in added]
    shipped, text_at = docs.sparkSession.sparkContext.broadcast(model), rest.index(text_col)

    def run(batches):
        encoder = _encoder(shipped.value)
        for batch in batches:
            for at, to, data, offsets in text_chunks(batch.column(text_at)):
                data = data.tobytes()
                texts = [data[a:b].decode() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                found = encoder.encode(texts)
                rows = pa.array(np.cumsum([0] + [len(ids) for ids, _, _ in found]), pa.int32())
                lists = [pa.ListArray.from_arrays(rows, np.concatenate(column)) for column in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays([*(c.slice(at, to - at) for c in batch.columns), *lists],
                                                 [*rest, *added])

    return docs.select(*rest).mapInArrow(run, with_columns(docs, rest, _ADDED))


def decode_pieces(encoded: DataFrame, model: bytes, ids_col: str = "piece_ids") -> DataFrame:
    """``encoded`` with ``decoded``, the text that the library makes of the ids;
    of no ids, or NULL, an empty one."""
    rest = [c for c in encoded.columns if c != "decoded"]
    shipped, ids_at = encoded.sparkSession.sparkContext.broadcast(model), rest.index(ids_col)

    def run(batches):
        processor = _processor(shipped.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                ids = [i or [] for i in rows.column(ids_at).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.array([processor.decode(i) if i else "" for i in ids], pa.string())],
                    [*rest, "decoded"])

    return encoded.select(*rest).mapInArrow(run, with_columns(encoded, rest, "decoded string"))
