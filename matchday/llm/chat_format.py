"""Chat formatting by columnar byte assembly.

A conversation becomes one string in which control strings mark its turns:

    <|turn|>user<|text|>How are you?<|end|><|turn|>assistant<|text|>Fine.<|end|>

Control strings that occur inside a role or text, also those of other common
templates, get a backslash after their first character, so that no text can
start or end a turn; ``unescape`` takes it away again.

Nothing is joined turn by turn. The lengths of all segments of a batch give
their offsets, and one scatter copies markers, roles and texts into a buffer
allocated for the whole batch.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .grouped import whole_groups
from .wordhash import slices, utf8

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
#: Begins of control strings: of this template, <s> and </s>, [INST] and [/INST].
_CONTROL = r"([<\[])(\\*)(\||/?s>|/?INST\])"
_ESCAPED = re.compile(r"([<\[])\\(\\*)(\||/?s>|/?INST\])")
_TURN = re.compile(f"{re.escape(TURN)}(.*?){re.escape(TEXT)}(.*?){re.escape(END)}", re.S)
LEARNED_ROLE = "assistant"


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.fill_null(texts, ""), _CONTROL, r"\1\\\2\3")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def assemble(roles: pa.Array, texts: pa.Array) -> tuple[pa.Buffer, np.ndarray, np.ndarray]:
    """The bytes of all turns in a row, where each turn starts, and where its text does."""
    markers = np.frombuffer((TURN + TEXT + END).encode(), np.uint8)
    marker_at = np.cumsum([0, len(TURN), len(TEXT), len(END)])
    roles, texts = escape(roles), escape(texts)
    _, role_starts = utf8(roles)
    _, text_starts = utf8(texts)
    lengths = np.empty((len(texts), 5), np.int64)
    lengths[:, 0::2] = np.diff(marker_at)
    lengths[:, 1], lengths[:, 3] = np.diff(role_starts), np.diff(text_starts)
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    buffer = pa.allocate_buffer(int(offsets[-1]))
    out = np.frombuffer(buffer, np.uint8)
    for begin, end in slices(texts):
        role_bytes, role_at = utf8(roles.slice(begin, end - begin))
        text_bytes, text_at = utf8(texts.slice(begin, end - begin))
        source = np.concatenate([markers, role_bytes, text_bytes])
        comes_from = np.empty((end - begin, 5), np.int64)
        comes_from[:, 0::2] = marker_at[:3]
        comes_from[:, 1] = len(markers) + role_at[:-1]
        comes_from[:, 3] = len(markers) + len(role_bytes) + text_at[:-1]
        first, last = offsets[5 * begin], offsets[5 * end]
        shift = comes_from.ravel() - (offsets[5 * begin:5 * end] - first)
        gather = np.repeat(shift, lengths[begin:end].ravel()) + np.arange(last - first)
        np.take(source, gather, out=out[first:last])
    return buffer, offsets[::5], offsets[3::5]


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in whole_groups(batches, "_conv"):
        batch = table.to_batches()[0]
        roles, texts = batch.column("role"), batch.column("text")
        buffer, turn_at, text_at = assemble(roles, texts)
        keys = batch.column("_conv").to_numpy()
        begins = np.concatenate([[0], np.flatnonzero(np.diff(keys)) + 1, [len(keys)]])
        formatted = pa.LargeStringArray.from_buffers(len(begins) - 1, pa.py_buffer(turn_at[begins].astype(np.int64)), buffer)
        learned = np.flatnonzero(pc.fill_null(pc.equal(roles, LEARNED_ROLE), False).to_numpy(zero_copy_only=False))
        start = text_at[learned]
        stop = turn_at[learned + 1] - len(END)
        of_conv = np.searchsorted(begins, learned, side="right") - 1
        base = turn_at[begins][of_conv]
        spans = pa.StructArray.from_arrays([pa.array(start - base), pa.array(stop - base)], ["start", "end"])
        spans = pa.ListArray.from_arrays(pa.array(np.searchsorted(learned, begins), pa.int32()), spans)
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id").take(pa.array(begins[:-1])).cast(pa.int64()), pa.array(np.diff(begins)),
             formatted.cast(pa.string()), spans], ["conv_id", "n_turns", "formatted", "loss_spans"])


def format_conversations(conversations: DataFrame) -> DataFrame:
    """``(conv_id, n_turns, formatted, loss_spans)``, one row per conversation.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are ignored. Turns stand in the order of ``turn`` (null last, ties
    by role and text). A null role or text is empty. Rows without a ``conv_id``
    form one conversation. ``loss_spans`` holds the byte ranges of the
    assistant's texts in ``formatted``, the only part that a model should learn
    to write.
    """
    rows = conversations.select("conv_id", "turn", F.col("role").cast("string"), F.col("text").cast("string"),
                                F.coalesce(F.col("conv_id").cast("long"), F.lit(-(1 << 63))).alias("_conv"))
    return (rows.repartition("_conv").sortWithinPartitions("_conv", F.asc_nulls_last("turn"), "role", "text")
            .mapInArrow(_format, "conv_id long, n_turns long, formatted string, loss_spans array<struct<start:long,end:long>>"))


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The roles and texts of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _digest(formatted: pa.Array, spans: pa.Array) -> pa.Array:
    rows = []
    for text, ranges in zip(formatted.to_pylist(), spans.to_pylist()):
        turns, whole = read_turns(text), text.encode()
        learned = "".join(unescape(whole[r["start"]:r["end"]].decode()) for r in ranges)
        rows.append({"n_turns": len(turns), "loss_chars": len(learned),
                     "turns_sha256": hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(),
                     "loss_sha256": hashlib.sha256(learned.encode()).hexdigest()})
    return pa.array(rows, pa.struct([("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                                     ("loss_chars", pa.int64()), ("loss_sha256", pa.string())]))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """What the formatted conversations hold, read back from them: digests of all
    turns and of the text under the loss mask, to compare with the originals."""
    digest = F.arrow_udf(_digest, "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string")
    return (format_conversations(conversations).withColumn("read", digest("formatted", "loss_spans"))
            .select("conv_id", "read.*", F.length("formatted").cast("long").alias("formatted_chars")))
