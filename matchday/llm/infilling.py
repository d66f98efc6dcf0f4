"""Fill-in-the-middle training texts, cut from seekable compressed frames.

A model learns to fill gaps from texts whose middle comes last, behind what stands
before and after it. Texts are kept as independent zstandard frames, each with the
number of units (words and single other characters) and code points before it. To cut
a text at a unit only the frame that holds the cut is decompressed; all other frames
are handed on as they are. The rearranged text is again a sequence of frames, which
any zstandard reader takes as one stream, and digests are taken while it streams by.
A new choice of cuts, say for the next epoch, thus costs two small frames a text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .grouped import small_batches
from .wordhash import slices, utf8

#: Marks before what precedes the gap, what follows it, and what fills it.
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Bytes of text in a frame, up to the next unit.
FRAME = 1 << 16
PLAIN, PSM, SPM = "plain", "psm", "spm"

_FRAMES = "frames array<struct<unit:long,char:long,data:binary>>, n long, n_chars long"
_ARRANGED = "form string, prefix_chars long, middle_chars long, output binary"


def _starts(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which bytes begin a unit, and which begin a code point."""
    letter = ((data | np.uint8(32)) - np.uint8(97)) < 26
    point = (data & np.uint8(0xC0)) != 0x80
    unit = point.copy()
    unit[1:] &= ~(letter[1:] & letter[:-1])
    return unit, point


def _framed(size: int):
    def frame(texts: pa.Array) -> pa.Array:
        press = zstandard.ZstdCompressor(level=1)
        units, chars, frames, sizes, totals = [], [], [], [], []
        for begin, end in slices(texts):
            data, offsets = utf8(texts.slice(begin, end - begin))
            for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                own = data[start:stop]
                unit, point = _starts(own)
                cuts = [0]
                if len(own) > size:
                    places = np.flatnonzero(unit)
                    later = np.searchsorted(places, np.arange(size, len(own), size))
                    cuts = np.unique(np.append(0, places[later[later < len(places)]])).tolist()
                before = [0, 0]
                for a, b in zip(cuts, [*cuts[1:], len(own)]):
                    units.append(before[0])
                    chars.append(before[1])
                    frames.append(press.compress(own[a:b].tobytes()))
                    before = [before[0] + int(np.count_nonzero(unit[a:b])), before[1] + int(np.count_nonzero(point[a:b]))]
                sizes.append(len(cuts))
                totals.append(before)
        parts = pa.StructArray.from_arrays([pa.array(units, pa.int64()), pa.array(chars, pa.int64()), pa.array(frames, pa.binary())],
                                           ["unit", "char", "data"])
        lists = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *sizes]), pa.int32()), parts)
        counts = np.array(totals, np.int64).reshape(-1, 2)
        return pa.StructArray.from_arrays([lists, pa.array(counts[:, 0]), pa.array(counts[:, 1])], ["frames", "n", "n_chars"])
    return F.arrow_udf(frame, _FRAMES)


def frame_texts(documents: DataFrame, size: int = FRAME) -> DataFrame:
    """``documents`` with ``frames`` in place of ``text``, the numbers of units ``n`` and
    of code points ``n_chars``, and ``marked``: whether the text holds one of the marks.

    A null text becomes an empty one. Other columns stay, but for those of these names.
    """
    small_batches(documents.sparkSession)
    marked = F.coalesce(F.col("text").rlike("<[PSM]>"), F.lit(False))
    kept = [c for c in documents.columns if c not in ("text", "frames", "n", "n_chars", "marked")]
    return (documents.select(*kept, _framed(size)("text").alias("_framed"), marked.alias("marked"))
            .select(*kept, "_framed.*", "marked"))


@dataclass
class _Text:
    """One text's frames, cut at units."""

    units: np.ndarray
    chars: np.ndarray
    frames: list[bytes]
    _open: tuple = (-1, b"", None, None)

    def place(self, unit: int) -> tuple[int, int, int]:
        """The frame that holds a unit, the byte there, and the code points before it."""
        frame = max(0, int(np.searchsorted(self.units, unit, side="right")) - 1)
        if self._open[0] != frame:
            data = zstandard.ZstdDecompressor().decompress(self.frames[frame])
            starts, points = _starts(np.frombuffer(data, np.uint8))
            self._open = (frame, data, np.append(np.flatnonzero(starts), len(data)), points)
        _, _, starts, points = self._open
        byte = int(starts[min(unit - int(self.units[frame]), len(starts) - 1)])
        return frame, byte, int(self.chars[frame]) + int(np.count_nonzero(points[:byte]))

    def between(self, start: tuple, stop: tuple, press: zstandard.ZstdCompressor) -> list[bytes]:
        """Frames of the text between two places; only cut frames are compressed anew."""
        found = []
        for frame in range(start[0], stop[0] + 1):
            first = start[1] if frame == start[0] else 0
            last = stop[1] if frame == stop[0] else None
            if not first and last is None:
                found.append(self.frames[frame])
            elif last != first:
                data = (self._open[1] if self._open[0] == frame
                        else zstandard.ZstdDecompressor().decompress(self.frames[frame]))
                found.append(press.compress(data[first:last]))
        return found


def _arranged(share: int, swapped: int):
    press = zstandard.ZstdCompressor(level=1)
    marks = {m: press.compress(m.encode()) for m in (PREFIX, SUFFIX, MIDDLE)}

    def arrange(keys: pa.Array, lists: pa.Array, sizes: pa.Array, marked: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor(level=1)
        rows = []
        offsets, parts = np.asarray(lists.offsets), lists.values
        units, chars, data = (parts.field(i) for i in range(3))
        for i, (key, n, plain) in enumerate(zip(keys.to_pylist(), sizes.to_pylist(), marked.to_pylist())):
            a, b = int(offsets[i]), int(offsets[i + 1])
            frames = data.slice(a, b - a).to_pylist()
            h = np.frombuffer(hashlib.sha256(key.encode()).digest()[:16], ">u4").tolist()
            if plain or not n or h[2] % 100 >= share:
                rows.append((PLAIN, None, None, b"".join(frames)))
                continue
            text = _Text(units.slice(a, b - a).to_numpy(), chars.slice(a, b - a).to_numpy(), frames)
            cuts = [text.place(unit) for unit in sorted((h[0] % (n + 1), h[1] % (n + 1)))]
            start, stop = (0, 0, 0), (len(frames), 0, 0)
            prefix = [marks[PREFIX], *text.between(start, cuts[0], compress)]
            middle = [marks[MIDDLE], *text.between(*cuts, compress)]
            suffix = [marks[SUFFIX], *text.between(cuts[1], (stop[0] - 1, None, 0), compress)]
            form = SPM if h[3] % 100 < swapped else PSM
            order = (suffix, prefix, middle) if form == SPM else (prefix, suffix, middle)
            rows.append((form, cuts[0][2], cuts[1][2] - cuts[0][2], b"".join(f for part in order for f in part)))
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.binary())
        columns = zip(*rows) if rows else [[]] * 4
        return pa.StructArray.from_arrays([pa.array(list(c), k) for c, k in zip(columns, kinds)],
                                          ["form", "prefix_chars", "middle_chars", "output"])
    return F.arrow_udf(arrange, _ARRANGED)


def fill_in_middle(framed: DataFrame, seed: int = 1, share: int = 90, swapped: int = 20) -> DataFrame:
    """``framed`` with ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    ``framed`` comes from :func:`frame_texts` and has a ``doc_id``. It and ``seed``
    decide, so that rows with equal ids are cut at the same units. ``share`` percent of
    the texts are rearranged: ``psm`` puts prefix, suffix and middle in this order, and
    ``spm``, ``swapped`` percent of them, the suffix first. The others are ``plain`` and
    have no lengths; so are empty texts and those that hold one of the marks. ``output``
    is the text as zstandard frames. Columns of these names are replaced.
    """
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    new = ("form", "prefix_chars", "middle_chars", "output")
    found = _arranged(share, swapped)(key, "frames", "n", "marked")
    return framed.select(*[c for c in framed.columns if c not in new], found.alias("_arranged")).select(
        *[c for c in framed.columns if c not in new], "_arranged.*")


def _streamed(frames: bytes, size: int = 1 << 16) -> Iterator[bytes]:
    with zstandard.ZstdDecompressor().stream_reader(frames, read_across_frames=True) as stream:
        while part := stream.read(size):
            yield part


def _rebuilt(output: bytes, form: str) -> bytes:
    """The text from which an output was made."""
    text = b"".join(_streamed(output))
    if form == PLAIN:
        return text
    first, second = (m.encode() for m in ((PREFIX, SUFFIX) if form == PSM else (SUFFIX, PREFIX)))
    one, two = text.removeprefix(first).split(second, 1)
    two, middle = two.split(MIDDLE.encode(), 1)
    return one + middle + two if form == PSM else two + middle + one


def output_text(output: str | Column) -> Column:
    """The text that frames hold."""
    return F.arrow_udf(lambda rows: pa.array([None if r is None else b"".join(_streamed(r)).decode() for r in rows.to_pylist()],
                                             pa.string()), "string")(output)


def output_digest(output: str | Column) -> Column:
    """SHA-256 of the text that frames hold, taken piece by piece."""
    def digest(frames: bytes) -> str:
        found = hashlib.sha256()
        for part in _streamed(frames):
            found.update(part)
        return found.hexdigest()
    return F.arrow_udf(lambda rows: pa.array([None if r is None else digest(r) for r in rows.to_pylist()], pa.string()),
                       "string")(output)


def original_text(output: str | Column, form: str | Column) -> Column:
    """The text from which an output was made, read from the output and its ``form``."""
    return F.arrow_udf(lambda rows, forms: pa.array([_rebuilt(*r).decode() for r in zip(rows.to_pylist(), forms.to_pylist())],
                                                    pa.string()), "string")(output, form)


def document_infillings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stored documents rearranged, with digests of the outputs and of the texts
    rebuilt from them."""
    framed = frame_texts(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return fill_in_middle(framed).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", output_digest("output").alias("output_sha256"),
        F.sha2(original_text("output", "form"), 256).alias("restored_sha256"))
