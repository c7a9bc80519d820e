"""Turn conversations into single training texts with a mask of what to learn from.

Every turn is wrapped in control strings of its role. Control strings inside a text are escaped
with a backslash, so the turns can be read back exactly. The texts are assembled column-wise:
lengths, offsets and target positions are computed for a whole batch of conversations, and all
headers and contents are copied into one buffer.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Strings that open and close a turn, per role. Any other role is named inside its opening.
MARKS = {
    "system": ("<<SYS>>", "<</SYS>>"),
    "user": ("[INST]", "[/INST]"),
    "assistant": ("<s>", "</s>"),
}
OTHER_OPEN, OTHER_NAMED, OTHER_CLOSE = "[ROLE]", "[:]", "[/ROLE]"
LEARNED_ROLE = "assistant"
CONTROLS = [mark for pair in MARKS.values() for mark in pair] + [
    OTHER_OPEN, OTHER_NAMED, OTHER_CLOSE]
_TO_ESCAPE = "|".join([r"\\", *map(re.escape, CONTROLS)])
_ESCAPABLE = re.compile(_TO_ESCAPE)
_TURN = re.compile("|".join(
    [f"{re.escape(a)}(?P<{role}>(?:[^\\\\]|\\\\.)*?){re.escape(b)}" for role, (a, b) in MARKS.items()]
    + [f"{re.escape(OTHER_OPEN)}(?P<name>(?:[^\\\\]|\\\\.)*?){re.escape(OTHER_NAMED)}"
       f"(?P<other>(?:[^\\\\]|\\\\.)*?){re.escape(OTHER_CLOSE)}"]), re.DOTALL)


def escape(text: str) -> str:
    """The text with backslashes doubled and one put inside every control string in it."""
    return _ESCAPABLE.sub(lambda m: m[0][0] + "\\" + m[0][1:], text)


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """The ``(role, text)`` turns of a formatted conversation."""
    turns, at = [], 0
    while at < len(formatted):
        found = _TURN.match(formatted, at)
        at = found.end()
        role = found.lastgroup
        turns.append((unescape(found["name"]) if role == "other" else role,
                      unescape(found[role])))
    return turns


def _assemble(rows: pa.Table) -> pa.RecordBatch:
    """One row per conversation from turns in order, copied into one preallocated buffer."""
    roles, texts = rows.column("role").combine_chunks(), rows.column("text").combine_chunks()
    special = pc.match_substring_regex(texts, _TO_ESCAPE)
    if pc.any(special).as_py():
        texts = pa.array([escape(t) if s else t for t, s in zip(
            texts.to_pylist(), special.to_pylist())], pa.string())
    kinds = pc.dictionary_encode(roles)
    names = kinds.dictionary.to_pylist()
    marks = [MARKS.get(name, (OTHER_OPEN + escape(name) + OTHER_NAMED, OTHER_CLOSE))
             for name in names]
    chunks = [mark.encode() for pair in marks for mark in pair]
    source = np.concatenate([np.frombuffer(b"".join(chunks), np.uint8),
                             np.frombuffer(texts.buffers()[2] or b"", np.uint8)])
    chunk_sizes = np.array([len(chunk) for chunk in chunks], np.int64)
    chunk_starts = np.cumsum(chunk_sizes) - chunk_sizes
    bounds = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:][:len(texts) + 1].astype(
        np.int64)
    kind = kinds.indices.to_numpy().astype(np.int64)

    # Three segments per turn: opening, content, closing.
    sizes = np.stack([chunk_sizes[2 * kind], np.diff(bounds), chunk_sizes[2 * kind + 1]], 1).ravel()
    begins = np.stack([chunk_starts[2 * kind], bounds[:-1] + chunk_sizes.sum(),
                       chunk_starts[2 * kind + 1]], 1).ravel()
    ends = np.cumsum(sizes)
    out = np.empty(int(ends[-1]), np.uint8)
    scatter = np.arange(len(out))
    out[scatter] = source[scatter + np.repeat(begins - (ends - sizes), sizes)]

    ids = rows.column("conv_id").to_numpy()
    first = np.flatnonzero(np.r_[True, ids[1:] != ids[:-1]])
    offsets = np.r_[(ends - sizes)[3 * first], ends[-1]]
    learned = np.flatnonzero(np.array([name == LEARNED_ROLE for name in names])[kind])
    # Places are counted in characters: bytes that do not continue a character.
    chars = np.r_[0, np.cumsum((out & 0xC0) != 0x80)]
    owner = np.searchsorted(first, learned, "right") - 1
    base = chars[offsets[owner]]
    spans = np.stack([chars[(ends - sizes)[3 * learned + 1]] - base,
                      chars[ends[3 * learned + 1]] - base], 1)
    each = pa.FixedSizeListArray.from_arrays(pa.array(spans.ravel(), pa.int64()), 2)
    per_conversation = np.searchsorted(owner, np.arange(len(first) + 1))
    return pa.RecordBatch.from_arrays([
        pa.array(ids[first]),
        pa.LargeStringArray.from_buffers(len(first), pa.py_buffer(offsets.astype(np.int64)),
                                         pa.py_buffer(out)).cast(pa.string()),
        pa.ListArray.from_arrays(pa.array(per_conversation, pa.int32()),
                                 each.cast(pa.list_(pa.int64())))],
        names=["conv_id", "formatted", "loss_spans"])


def _format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of sorted turns; the last conversation of a batch waits for the next one."""
    waiting = []
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch.column("conv_id").to_numpy()
        last = int(np.searchsorted(ids, ids[-1]))
        if last or waiting and waiting[-1].column("conv_id")[-1].as_py() != ids[0]:
            yield _assemble(pa.Table.from_batches([*waiting, batch.slice(0, last)]))
            waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield _assemble(pa.Table.from_batches(waiting))


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, formatted, loss_spans`` for every conversation.

    ``loss_spans`` holds ``[start, end]`` character places of every assistant text. Turns are
    taken by ``turn``, nulls first and ties by role and text; repeated rows are repeated turns.
    Null roles and texts count as empty. Only one conversation at a time has to fit in memory
    beside a batch.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn",
                        F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text"))
    return rows.repartition("conv_id").sortWithinPartitions(
        "conv_id", "turn", "role", "text").select("conv_id", "role", "text").mapInArrow(
        _format_batches, "conv_id long, formatted string, loss_spans array<array<long>>")


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for conv, text, spans in zip(*(batch.column(c).to_pylist() for c in (
                "conv_id", "formatted", "loss_spans"))):
            turns = read_turns(text)
            loss = "".join(unescape(text[a:b]) for a, b in spans)
            rows.append((conv, len(turns), sha256("".join(
                f"{role}\n{said}\n" for role, said in turns).encode()).hexdigest(),
                len(loss), sha256(loss.encode()).hexdigest(), len(text)))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=[
                "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256",
                "formatted_chars"])


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What can be read back from formatted conversations: their turns and masked text."""
    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(
        _digest_batches, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                         "loss_sha256 string, formatted_chars long")
