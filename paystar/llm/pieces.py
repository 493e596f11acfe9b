"""SentencePiece encoding that knows where in the original text every piece came from.

A SentencePiece model first normalises a text, then splits the result into
pieces, so pieces no longer line up with the text as it was written.  Here the
normalisation keeps a record of where each byte came from:

1. The model's compiled character map is a trie of UTF-8 prefixes.  At each
   character the longest prefix in the map is replaced by its normal form.
2. Every byte of the result remembers the place of the prefix that it replaced.
3. No piece of the model reaches over a white space that follows something else,
   so each distinct run between such places is split into pieces only once.
4. The widths of the pieces, laid over the record, give each piece's span of
   bytes in the original text.

The spans of a document follow each other without gaps.  White space that the
model drops belongs to the piece before it, or to none at the start.  Where a
character has no piece of its own and falls back to bytes, its last byte carries
the span and those before it are empty.

Null texts count as empty; an empty text has no pieces but begin and end.  Rows
are encoded one by one, repeated ones too.  Texts of any length are encoded whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from paystar.llm.words import text_slices

_SPACE, _MARK = 0x20, np.frombuffer("▁".encode(), np.uint8)


@dataclass(frozen=True)
class CharacterMap:
    """Compiled normalisation rules: a double-array trie, and the normal forms its leaves point to.

    A unit of the trie holds a label in its low byte and bit 31, a leaf flag in bit 8
    and the distance to its children from bit 10 on, in steps of 256 if bit 9 is set.
    """

    units: np.ndarray
    forms: np.ndarray

    @staticmethod
    def compiled(blob: bytes) -> CharacterMap:
        size = int.from_bytes(blob[:4], "little")
        return CharacterMap(np.frombuffer(blob, "<u4", size // 4, 4), np.frombuffer(blob, np.uint8, offset=4 + size))

    def _children(self, units: np.ndarray) -> np.ndarray:
        return (units >> np.uint32(10)) << ((units & np.uint32(1 << 9)) >> np.uint32(6))

    def longest(self, raw: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Length of the longest mapped prefix at each start (0: none), and the place of its form."""
        length, form = np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64)
        node = np.repeat(self._children(self.units[:1]), len(starts))
        live, depth = np.arange(len(starts)), 0
        while len(live):
            live = live[starts[live] + depth < stops[live]]
            label = raw[starts[live] + depth].astype(np.uint32)
            at = node[live] ^ label
            unit = self.units[at]
            found = (label > 0) & ((unit & np.uint32(0x800000FF)) == label)
            live, at, unit = live[found], at[found], unit[found]
            node[live] = at ^ self._children(unit)
            depth += 1
            ends = live[(unit >> np.uint32(8)) & np.uint32(1) == 1]
            length[ends], form[ends] = depth, self.units[node[ends]] & np.uint32(0x7FFFFFFF)
        return length, form


def mapped(raw: np.ndarray, at: np.ndarray, rules: CharacterMap | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Replace the longest mapped prefix at every character.

    Takes the bytes of some texts and each text's offsets in them.  Returns the new
    bytes, for each the place of the prefix that it replaces, and the new offsets.
    """
    starts = np.flatnonzero((raw & 0xC0) != 0x80)
    width = np.diff(np.append(starts, len(raw)))
    if rules is None:
        return raw, np.repeat(starts, width), at
    length, form = rules.longest(raw, starts, at[np.searchsorted(at, starts, "right")])
    taken, reach = np.ones(len(starts), bool), 0
    for i in np.flatnonzero(length > width).tolist():  # the few prefixes of several characters
        if starts[i] >= reach:
            reach = starts[i] + length[i]
            taken[i + 1:np.searchsorted(starts, reach)] = False
    starts, width, length, form = starts[taken], width[taken], length[taken], form[taken]
    ends = np.flatnonzero(rules.forms == 0)
    size = np.where(length > 0, ends[np.searchsorted(ends, form)] - form, width)
    source = np.where(length > 0, len(raw) + form, starts)
    first = np.concatenate(([0], np.cumsum(size)))
    index = np.repeat(source - first[:-1], size) + np.arange(first[-1])
    return np.concatenate((raw, rules.forms))[index], np.repeat(starts, size), first[np.searchsorted(starts, at)]


class PieceEncoder:
    """Encodes slices of texts with one model; made once in every Python worker."""

    def __init__(self, model: bytes) -> None:
        self.whole = SentencePieceProcessor(model_proto=model)
        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        rules, self.trainer = proto.normalizer_spec, proto.trainer_spec
        kinds = proto.SentencePiece
        if not self.trainer.byte_fallback or self.trainer.treat_whitespace_as_suffix or not rules.escape_whitespaces:
            raise ValueError("the model must mark white space before words and fall back to bytes")
        if any(p.type == kinds.USER_DEFINED or "▁" in p.piece.lstrip("▁") for p in proto.pieces):
            raise ValueError("the model has pieces that reach over white space")
        self.rules = CharacterMap.compiled(rules.precompiled_charsmap) if rules.precompiled_charsmap else None
        self.prefix, self.squeeze = rules.add_dummy_prefix, rules.remove_extra_whitespaces
        self.width = np.array([1 if p.type == kinds.BYTE else len(p.piece.replace("▁", " ").encode()) for p in proto.pieces])
        # The same pieces without any normalisation, for runs that are normalised already.
        rules.precompiled_charsmap, rules.add_dummy_prefix, rules.remove_extra_whitespaces = b"", False, False
        self.runs = SentencePieceProcessor(model_proto=proto.SerializeToString())

    def normalised(self, raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Bytes, their places in ``raw``, and each text's offsets; white space is a plain space throughout."""
        data, source, at = mapped(raw, at, self.rules)
        keep = np.ones(len(data), bool)
        if self.squeeze:
            space = data == _SPACE
            opens = at[:-1][at[:-1] < at[1:]]
            before = np.concatenate(([True], space[:-1])) if len(space) else space
            before[opens] = True
            keep = ~(space & before)
            last = np.concatenate(([0], np.cumsum(keep)))
            closing = np.flatnonzero(keep)[last[at[1:]][last[at[:-1]] < last[at[1:]]] - 1]
            keep[closing[space[closing]]] = False
        # The mark itself may stand in a text; to the model it is white space as well.
        marks = np.flatnonzero(data[:-2] == _MARK[0]) if len(data) > 2 else np.zeros(0, int)
        marks = marks[(data[marks + 1] == _MARK[1]) & (data[marks + 2] == _MARK[2])]
        if len(marks):
            data = data.copy()
            data[marks] = _SPACE
            keep[marks + 1] = keep[marks + 2] = False
        if not keep.all():
            at = np.concatenate(([0], np.cumsum(keep)))[at]
            data, source = data[keep], source[keep]
        if self.prefix:
            full = at[:-1][at[:-1] < at[1:]]
            grown = np.concatenate(([0], np.cumsum(at[:-1] < at[1:])))
            data, source, at = np.insert(data, full, _SPACE), np.insert(source, full, source[full]), at + grown
        return data, source, at

    def encode(self, raw: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts in a row, the first and end byte of each in its text, and each text's offsets in the ids."""
        data, source, offsets = self.normalised(raw, at)
        if not len(data):
            return *(np.zeros(0, np.int64) for _ in range(3)), np.zeros(len(at), np.int64)
        cut = np.zeros(len(data) + 1, bool)
        cut[1:-1] = (data[1:] == _SPACE) & (data[:-1] != _SPACE)
        cut[offsets] = True
        cuts = np.flatnonzero(cut)
        runs = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data)).dictionary_encode()
        split = self.runs.encode(runs.dictionary.to_pylist(), num_threads=1)
        sizes = np.fromiter(map(len, split), np.int64, len(split))
        known = np.fromiter(chain.from_iterable(split), np.int64, int(sizes.sum()))
        which = runs.indices.to_numpy()
        first = np.concatenate(([0], np.cumsum(sizes[which])))
        ids = known[np.repeat((np.cumsum(sizes) - sizes)[which] - first[:-1], sizes[which]) + np.arange(first[-1])]
        places = np.concatenate(([0], np.cumsum(self.width[ids])))
        texts = first[np.searchsorted(cuts, offsets)]
        source = np.append(source, len(raw))
        start = np.repeat(at[:-1], np.diff(texts))
        ends = source[places[1:]]
        closing = texts[1:][texts[:-1] < texts[1:]] - 1
        ends[closing] = at[1:][texts[:-1] < texts[1:]]
        return ids, source[places[:-1]] - start, ends - start, texts


@lru_cache(maxsize=2)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def read_model(path: str) -> bytes:
    """The model file; tasks get its bytes, so executors need no copy of the file."""
    with open(path, "rb") as file:
        return file.read()


def encoded(docs: DataFrame, model: bytes) -> DataFrame:
    """doc_id, ids, starts, ends and decoded of every row of ``docs``.

    ``ids`` are little-endian unsigned 32-bit integers with the model's begin and end
    ids, as token files hold them.  ``starts`` and ``ends`` give the span of each piece in
    the bytes of the text, begin and end ids left out.  ``decoded`` is what the model makes
    of the ids again.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model)
        begin, end = encoder.trainer.bos_id, encoder.trainer.eos_id
        for batch in batches:
            for first, stop, raw, at in text_slices(batch.column("text"), lower=False):
                ids, starts, ends, offsets = encoder.encode(raw, at)
                framed = np.insert(ids, np.column_stack((offsets[:-1], offsets[1:])).ravel(),
                                   np.tile([begin, end], stop - first)).astype("<u4")
                bounds = offsets + 2 * np.arange(len(offsets))
                decoded = encoder.whole.decode([framed[s:e].tolist() for s, e in zip(bounds, bounds[1:])], num_threads=1)
                lists = pa.array(offsets.astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, stop - first),
                     pa.Array.from_buffers(pa.binary(), stop - first,
                                           [None, pa.py_buffer((4 * bounds).astype(np.int32)), pa.py_buffer(framed)]),
                     pa.ListArray.from_arrays(lists, pa.array(starts)), pa.ListArray.from_arrays(lists, pa.array(ends)),
                     pa.array(decoded, pa.string())],
                    ["doc_id", "ids", "starts", "ends", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids binary, starts array<long>, ends array<long>, "
             "decoded string")
