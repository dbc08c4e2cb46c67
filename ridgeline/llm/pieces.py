"""SentencePiece encoding and decoding on the ``tokenizers`` library.

The model file is parsed here, field by field, and rebuilt as a tokenizer:
normaliser, the marker that stands for a space, piece scores (a unigram model or
ranked merges) and byte fallback for characters outside the vocabulary. Texts are
encoded in multithreaded batches, and held against the original library.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from ridgeline.llm.frames import map_texts
from ridgeline.sources.files import read_dataset

SPACE = "▁"
#: Appended to a model file, it turns off the normaliser's leading space (field 3.3).
NO_LEADING_SPACE = bytes([3 << 3 | 2, 2, 3 << 3, 0])
#: Piece types in the model file.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2
MODEL_FILE = "piece_bpe_32k.model"
#: Texts encoded together hold about this many characters, which bounds memory.
BATCH_CHARS = 1 << 18

#: Words whose pieces a codec remembers before it forgets the rare ones.
REMEMBERED = 1 << 18
#: New words encoded together. Both libraries take far more memory for their results than
#: is kept of them.
LEARNED_TOGETHER = 4000
#: Words decoded together to check that they come back.
DECODED_TOGETHER = 2000
WORD = re.compile(" +[^ ]*|[^ ]+")

_BUILT: dict[bytes, PieceCodec] = {}


def fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and raw value of each field of a protobuf message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 0x7F) << shift
            if byte < 0x80:
                return value
            shift += 7

    while at < len(data):
        key = varint()
        kind = key & 7
        if kind == 0:
            yield key >> 3, varint()
        else:
            size = {1: 8, 5: 4}.get(kind) or varint()
            yield key >> 3, data[at:at + size]
            at += size


@dataclass(frozen=True)
class PieceModel:
    pieces: list[tuple[str, float, int]]  # text, score, type
    kind: int
    byte_fallback: bool
    charsmap: bytes
    dummy_prefix: bool
    squeeze_spaces: bool

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        pieces, trainer, normaliser = [], {}, {}
        for number, value in fields(data):
            if number == 1:
                piece = dict(fields(value))
                pieces.append((piece[1].decode(), struct.unpack("<f", piece[2])[0],
                               piece.get(3, NORMAL)))
            elif number == 2:
                trainer = dict(fields(value))
            elif number == 3:
                normaliser = dict(fields(value))
        return cls(pieces, trainer.get(3, UNIGRAM), bool(trainer.get(35, 0)),
                   normaliser.get(2, b""), bool(normaliser.get(3, 1)), bool(normaliser.get(4, 1)))

    @property
    def by_word(self) -> bool:
        """Whether no piece reaches past the end of a word, so words can be encoded singly."""
        return not any(SPACE in text.lstrip(SPACE) for text, _, _ in self.pieces)

    def tokenizer(self) -> Tokenizer:
        """The same model for the ``tokenizers`` library, without the leading space."""
        ids = {text: i for i, (text, _, _) in enumerate(self.pieces)}
        unknown = next(i for i, piece in enumerate(self.pieces) if piece[2] == UNKNOWN)
        if self.kind == UNIGRAM:
            model = models.Unigram([(t, s) for t, s, _ in self.pieces], unknown, self.byte_fallback)
        elif self.kind == BPE:
            model = models.BPE(ids, self._merges(ids), unk_token=self.pieces[unknown][0],
                               fuse_unk=True, byte_fallback=self.byte_fallback)
        else:
            raise ValueError(f"piece model of type {self.kind} is neither unigram nor BPE")
        out = Tokenizer(model)
        steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        if self.squeeze_spaces:
            steps += [normalizers.Strip(), normalizers.Replace(Regex(" {2,}"), " ")]
        out.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
        if self.by_word:
            out.pre_tokenizer = pre_tokenizers.Split(Regex(f"{SPACE}+[^{SPACE}]*"), "isolated")
        out.decoder = decoders.Sequence([
            decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse(),
            *[decoders.Strip(" ", 1, 0)] * self.dummy_prefix])
        return out

    def _merges(self, ids: dict[str, int]) -> list[tuple[str, str]]:
        """All ways to join two pieces into a third, the best-scored piece first."""
        found = []
        for text, score, kind in self.pieces:
            if kind in (NORMAL, USER_DEFINED):
                halves = [(text[:i], text[i:]) for i in range(1, len(text))]
                found += [(-score, ids[a], ids[b], a, b) for a, b in halves
                          if a in ids and b in ids]
        return [(a, b) for *_, a, b in sorted(found)]


class PieceCodec:
    """Encodes and decodes batches of texts, and knows where the two libraries agree."""

    def __init__(self, data: bytes):
        self.model = PieceModel.parse(data)
        self.tokenizer = self.model.tokenizer()
        self.by_word = self.model.by_word and not self.model.squeeze_spaces
        self.original = SentencePieceProcessor(model_proto=data + NO_LEADING_SPACE)
        self._known: dict[str, int] = {}
        self._ids, self._ends = np.zeros(0, np.int32), np.zeros(1, np.int64)
        self._agrees, self._returns = np.zeros(0, bool), np.zeros(0, bool)
        self._met = np.zeros(0, np.int64)

    def _forget(self) -> None:
        """Forget the words met only once since the last time, or all if most were met again."""
        kept = np.flatnonzero(self._met > 1)
        if len(kept) > REMEMBERED // 2:
            kept = kept[:0]
        words = list(self._known)
        self._known = {words[k]: i for i, k in enumerate(kept.tolist())}
        self._ids, ends = self._ids_of(kept)
        self._ends = np.concatenate([[0], ends])
        self._agrees, self._returns = self._agrees[kept], self._returns[kept]
        self._met = np.zeros(len(kept), np.int64)

    def _ids_of(self, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The piece ids of known words, one after the other, and where those of each end."""
        start, size = self._ends[code], self._ends[code + 1] - self._ends[code]
        ends = np.cumsum(size)
        return self._ids[np.repeat(start - ends + size, size) + np.arange(size.sum())], ends

    def _learn(self, words: list[str]) -> None:
        if len(self._known) > REMEMBERED:
            self._forget()
        new = [w for w in dict.fromkeys(words) if w not in self._known]
        if not new:
            return
        ids, sizes, agrees, returns = [self._ids], [], [self._agrees], [self._returns]
        for at in range(0, len(new), LEARNED_TOGETHER):
            part = new[at:at + LEARNED_TOGETHER]
            found = [x.ids for x in self.tokenizer.encode_batch_fast(part, add_special_tokens=False)]
            agrees.append(np.array([a == b for a, b in zip(found, self.original.encode(part, num_threads=1))]))
            returns.append(self._come_back(part, found))
            ids.append(np.fromiter(chain.from_iterable(found), np.int32))
            sizes += map(len, found)
        self._known.update(zip(new, range(len(self._known), len(self._known) + len(new))))
        self._ids, self._agrees, self._returns = map(np.concatenate, (ids, agrees, returns))
        self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(sizes)])
        self._met = np.concatenate([self._met, np.zeros(len(new), np.int64)])

    def _come_back(self, words: list[str], found: list[list[int]]) -> np.ndarray:
        """Whether decoding gives each word back; one by one only where many together fail."""
        lead = int(self.model.dummy_prefix)
        parts = [slice(a, a + DECODED_TOGETHER) for a in range(0, len(words), DECODED_TOGETHER)] \
            if self.by_word else []
        whole = self.tokenizer.decode_batch([list(chain.from_iterable(found[p])) for p in parts],
                                            skip_special_tokens=False)
        good = np.zeros(len(words), bool)
        for part, text in zip(parts, whole):
            good[part] = text == "".join(words[part])[lead:]
        left = np.flatnonzero(~good)
        single = self.tokenizer.decode_batch([found[k] for k in left], skip_special_tokens=False)
        good[left] = [text == words[k][lead:] for k, text in zip(left, single)]
        return good

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """All piece ids, the end of each text's ids, whether both libraries agree on the text,
        and whether decoding gives it back.

        The last two are remembered by word: where no piece reaches past a word, a text comes
        back if all its words do.
        """
        lead = " " if self.model.dummy_prefix else ""
        parts = [(WORD.findall(lead + t) if self.by_word else [lead + t]) if t else [] for t in texts]
        words = [w for part in parts for w in part]
        self._learn(words)
        code = np.fromiter(map(self._known.__getitem__, words), np.int64, len(words))
        self._met += np.bincount(code, minlength=len(self._met))
        ids, ends = self._ids_of(code)
        ends = np.concatenate([[0], ends])
        cuts = np.concatenate([[0], np.cumsum([len(part) for part in parts])]).astype(np.int64)
        agrees, returns = (np.diff(np.concatenate([[0], np.cumsum(~known[code])])[cuts]) == 0
                           for known in (self._agrees, self._returns))
        return ids, ends[cuts[1:]], agrees, returns

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        return self.tokenizer.decode_batch([x.tolist() for x in ids], skip_special_tokens=False)


def codec(data: bytes) -> PieceCodec:
    """The codec of a model file's bytes, built once in each process."""
    if data not in _BUILT:
        _BUILT[data] = PieceCodec(data)
    return _BUILT[data]


def _batches(column: pa.Array) -> Iterator[list[str | None]]:
    texts, size = [], 0
    for value in column:
        texts.append(value.as_py())
        size += len(texts[-1] or "")
        if size >= BATCH_CHARS:
            yield texts
            texts, size = [], 0
    if texts:
        yield texts


def encode_texts(docs: DataFrame, model_file: str | None = None,
                 keep: list[str] | None = None) -> DataFrame:
    """Piece ids of every whole text: ``row`` (the kept columns), ``ids``, ``n_tokens``,
    ``round_trip`` and ``parity``.

    ``round_trip`` says that decoding gives the text back; ``parity``, that the
    original library gives the same ids. ``model_file`` is read where the job is
    started; by default it is the 32k model in the folder that TOKENIZER_DIR
    names. A null or empty text has no ids and is true in both.
    """
    with open(model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def encode(column):
        coder, ids, ends, trips, same = codec(shared.value), [], [0], [], []
        for texts in _batches(column):
            found, stops, agrees, returns = coder.encode([t or "" for t in texts])
            trips += returns.tolist()
            ids.append(found)
            ends += (stops + ends[-1]).tolist()
            same += agrees.tolist()
        values = pa.array(np.concatenate(ids) if ids else np.zeros(0, np.int32))
        return [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values),
                np.diff(np.array(ends, np.int32)), np.array(trips, bool), np.array(same, bool)]

    return map_texts(docs, encode,
                     "ids array<int>, n_tokens int, round_trip boolean, parity boolean", keep)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Piece ids of every document, with checks of the round trip and of parity."""
    docs = read_dataset(spark, data_dir, "documents")
    return encode_texts(docs, keep=["doc_id"]).select(
        "row.doc_id", "n_tokens", "ids", "round_trip", "parity")
