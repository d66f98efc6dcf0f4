"""SentencePiece encoding and decoding with the tokenizers library.

The model file is read as a protobuf, and its parts are rebuilt: the normaliser
with its character map, the marker that stands for spaces, the pieces with their
scores (or the merges that the scores imply) and the bytes that stand in for
characters without a piece. The rebuilt tokenizer encodes batches on several
threads. If no piece reaches over a space, a batch holds the words that are new to
the task, and texts are put together from the words' pieces.

Every new word (or text) is verified against the SentencePiece library once. Where the
two differ, as they may on long runs of one character, the library's pieces count.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from ..sources.tables import read_table
from .grouped import small_batches
from .wordhash import slices

MARKER = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
#: Words whose pieces a task remembers.
REMEMBERED = 120_000
#: Bytes of text encoded together.
ENCODED = 1 << 18
#: Words encoded and verified in one go.
TOGETHER = 4096


@dataclass
class PieceModel:
    """What a model file says. Field numbers are those of its protobuf schema."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    unknown: int = 0
    byte_fallback: bool = False
    character_map: bytes = b""
    prefix: bool = True
    squeeze: bool = True
    escape: bool = True


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and raw values of one protobuf message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = number()
        if key & 7 == 0:
            yield key >> 3, number()
            continue
        length = {1: 8, 5: 4}.get(key & 7)
        length = number() if length is None else length
        yield key >> 3, data[at:at + length]
        at += length


def parse_model(data: bytes) -> PieceModel:
    model = PieceModel()
    for name, value in _fields(data):
        if name == 1:
            piece = {1: b"", 2: b"\0\0\0\0", 3: NORMAL} | dict(_fields(value))
            model.pieces.append((piece[1].decode(), struct.unpack("<f", piece[2])[0], piece[3]))
        elif name == 2:
            trainer = dict(_fields(value))
            model.kind, model.unknown = trainer.get(3, UNIGRAM), trainer.get(40, 0)
            model.byte_fallback = bool(trainer.get(35, 0))
        elif name == 3:
            rules = dict(_fields(value))
            model.character_map = rules.get(2, b"")
            model.prefix, model.squeeze, model.escape = (bool(rules.get(i, 1)) for i in (3, 4, 5))
    return model


def _merges(pieces: list[tuple[str, float, int]]) -> list[tuple[str, str]]:
    """Every way to make a piece of two others, best pieces first."""
    known = {piece: i for i, (piece, _, kind) in enumerate(pieces) if kind == NORMAL}
    found = [(-pieces[i][1], known[piece[:cut]], known[piece[cut:]]) for piece, i in known.items()
             for cut in range(1, len(piece)) if piece[:cut] in known and piece[cut:] in known]
    return [(pieces[left][0], pieces[right][0]) for _, left, right in sorted(found)]


def build_tokenizer(model: PieceModel) -> Tokenizer:
    if model.kind == UNIGRAM:
        core = models.Unigram([(p, s) for p, s, _ in model.pieces], model.unknown, model.byte_fallback)
    elif model.kind == BPE:
        core = models.BPE({p: i for i, (p, _, _) in enumerate(model.pieces)}, _merges(model.pieces),
                          unk_token=model.pieces[model.unknown][0], fuse_unk=True, byte_fallback=model.byte_fallback)
    else:
        raise ValueError(f"only unigram and BPE models can be rebuilt, not type {model.kind}")
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(model.character_map)] if model.character_map else []
    if model.squeeze:
        steps += [normalizers.Replace(Regex(" {2,}"), " "), normalizers.Strip()]
    if model.prefix:
        steps.append(normalizers.Prepend(" "))
    space = MARKER if model.escape else " "
    tokenizer.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", space)])
    tokenizer.decoder = decoders.Sequence([decoders.Replace(space, " "), decoders.ByteFallback(), decoders.Fuse(),
                                           *([decoders.Strip(" ", 1, 0)] if model.prefix else [])])
    return tokenizer


class Codec:
    """Both tokenizers of a model, and the pieces of the words seen so far."""

    def __init__(self, data: bytes):
        self.model = parse_model(data)
        self.tokenizer = build_tokenizer(self.model)
        self.bare = Tokenizer(self.tokenizer.model)
        self.library = sentencepiece.SentencePieceProcessor(model_proto=data)
        plain = self.model.prefix and self.model.escape and not self.model.squeeze and not self.model.character_map
        self.by_word = plain and not any(MARKER in piece.lstrip(MARKER) for piece, _, _ in self.model.pieces)
        self.words: dict[str, list[int]] = {}
        self.differing: set[str] = set()
        texts = [bytes([int(piece[3:5], 16)]) if kind == BYTE else piece.replace(MARKER, " ").encode() if kind != CONTROL else b""
                 for piece, _, kind in self.model.pieces]
        self._bytes = np.frombuffer(b"".join(texts), np.uint8)
        self._at = np.cumsum([0, *map(len, texts)])

    def _verified(self, tokenizer: Tokenizer, texts: list[str], forms: list[str]) -> list[bytes]:
        """The pieces of ``texts``, which the tokenizer takes as ``forms``."""
        found = []
        for start in range(0, len(texts), TOGETHER):
            part = texts[start:start + TOGETHER]
            ours = tokenizer.encode_batch_fast(forms[start:start + TOGETHER], add_special_tokens=False)
            for text, own, ids in zip(part, ours, self.library.encode(part, num_threads=1)):
                if own.ids != ids:
                    self.differing.add(text)
                found.append(np.array(ids, np.int32).tobytes())
        return found

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[bool]]:
        """The pieces of each text, and whether both tokenizers agree on them."""
        if len(self.words) > REMEMBERED:
            self.words, self.differing = {}, set()
        if not self.by_word:
            found = self._verified(self.tokenizer, texts, texts)
            return [np.frombuffer(ids, np.int32) for ids in found], [t not in self.differing for t in texts]
        split = []
        for text in texts:
            text = text.replace(MARKER, " ")
            # A word keeps the spaces before it, but for the one that every word has.
            split.append([] if not text else text.split(" ") if "  " not in text and text[0] != " " != text[-1]
                         else [w[1:] for w in _SPACED.findall(" " + text)])
        new = list(set(chain.from_iterable(split)).difference(self.words))
        self.words.update(zip(new, self._verified(self.bare, new, [MARKER + w.replace(" ", MARKER) for w in new])))
        self.words[""] = np.array([self.library.piece_to_id(MARKER)], np.int32).tobytes()
        look = self.words.__getitem__
        return ([np.frombuffer(b"".join(map(look, words)), np.int32) for words in split],
                [not self.differing or self.differing.isdisjoint(words) for words in split])

    def decode(self, ids: np.ndarray) -> str:
        lengths = self._at[ids + 1] - self._at[ids]
        ends = np.cumsum(lengths)
        gather = np.repeat(self._at[ids] - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)
        text = self._bytes[gather].tobytes().decode("utf-8", "replace")
        return text[1:] if self.model.prefix and text[:1] == " " else text


_SPACED = re.compile(" +[^ ]*")
_built: dict[bytes, Codec] = {}


def codec(data: bytes) -> Codec:
    """The codec of a model file, built once per Python process."""
    if data not in _built:
        _built[data] = Codec(data)
    return _built[data]


def _encoder(data: bytes):
    def encode(texts: pa.Array) -> pa.Array:
        ids, sizes, parity, restored = [], [0], [], []
        for begin, end in slices(texts, ENCODED):
            rows = [t or "" for t in texts.slice(begin, end - begin).to_pylist()]
            found, agreed = codec(data).encode(rows)
            ids.append(np.concatenate(found))
            sizes += map(len, found)
            parity += agreed
            restored += [codec(data).decode(own) == row for own, row in zip(found, rows)]
        pa.default_memory_pool().release_unused()
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()),
                                         pa.array(np.concatenate(ids) if ids else np.zeros(0, np.int32)))
        return pa.StructArray.from_arrays([lists, pa.array(parity, pa.bool_()), pa.array(restored, pa.bool_())],
                                          ["ids", "parity", "restored"])
    return F.arrow_udf(encode, "ids array<int>, parity boolean, restored boolean")


def _decoder(data: bytes):
    def decode(lists: pa.Array) -> pa.Array:
        values, offsets = lists.values.to_numpy(), np.asarray(lists.offsets)
        return pa.array([codec(data).decode(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:])], pa.string())
    return F.arrow_udf(decode, "string")


def read_model(path: str | None = None) -> bytes:
    """The bytes of a model file, by default the one in the folder TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def encode_texts(documents: DataFrame, model: bytes) -> DataFrame:
    """``documents`` with ``ids``, ``parity`` and ``restored``.

    ``ids`` are the pieces of the whole ``text``, none if it is null or empty.
    ``parity`` tells whether both tokenizers agree on them, and ``restored`` whether
    they decode to the text. Columns of these names that ``documents`` may have are
    replaced.
    """
    small_batches(documents.sparkSession)
    return (documents.withColumn("ids", _encoder(model)("text"))
            .withColumns({"parity": F.col("ids.parity"), "restored": F.col("ids.restored"), "ids": F.col("ids.ids")}))


def decode_ids(encoded: DataFrame, model: bytes) -> DataFrame:
    """``encoded`` with ``decoded``, the text that its ``ids`` stand for."""
    return encoded.withColumn("decoded", _decoder(model)("ids"))


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of every stored document, and whether they give its text back."""
    encoded = encode_texts(read_table(spark, tables_dir, "documents").select("doc_id", "text"), read_model())
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_pieces"), "ids", "parity", "restored")
