"""Remove long strings that occur more than once, by suffix order.

A string of ``LENGTH`` bytes is dealt out by its anchor: the one of its ``GRAM``-byte substrings
with the smallest hash. Equal strings have equal anchors, so they meet in one group wherever
they stand. Neighbouring strings of a text mostly share their anchor and travel as one stretch.
Stretches that repeat as a whole are settled by counting; the bytes of the others are put in
suffix order, where the previous and next smaller position show earlier matches.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.tables import Phases, numbered, text_or_empty
from tabprep.sources.tables import read_table

LENGTH = 400
GRAM = 64
SEGMENT = 1 << 24  # longer texts are worked through in parts of so many starts
GROUP_STRETCHES = 2_000  # anchors with more different stretches are counted string by string
BATCH_STRETCHES = 4_000  # about so many stretches share one suffix order
PLACE = ("doc_order", "row_id", "start")  # of two places the smaller is the earlier
_BASE = 0x9E3779B97F4A7C15
_UNDO = pow(_BASE, -1, 2**64)
STRETCHES = "anchor long, stretch long, doc_order long, row_id long, start long, n_starts int"


class _Powers:
    """Powers of the hash base and of its inverse, grown on demand."""

    up = down = np.ones(1, np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            for name, base in (("up", _BASE), ("down", _UNDO)):
                factors = np.full(2 * n, base, np.uint64)
                factors[0] = 1
                setattr(cls, name, np.multiply.accumulate(factors))
        return cls.up[:n], cls.down[:n]


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _sums(data: np.ndarray) -> np.ndarray:
    """Prefix sums from which the hash of any substring follows."""
    up, _ = _Powers.get(len(data) + 1)
    return np.r_[np.uint64(0), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:-1])]


def _hashes(sums: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    return _mix((sums[end] - sums[begin]) * _Powers.get(len(sums))[1][begin])


def _least_in_windows(keys: np.ndarray, size: int) -> np.ndarray:
    """The smallest of every ``size`` consecutive keys."""
    padded = np.full(-(-len(keys) // size) * size, np.iinfo(np.uint64).max)
    padded[:len(keys)] = keys
    blocks = padded.reshape(-1, size)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    n = len(keys) - size + 1
    return np.minimum(backward[:n], forward[size - 1:size - 1 + n])


def stretches(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor hash, own hash, first start and number of starts of every stretch of a text."""
    out = []
    for base in range(0, len(data) - LENGTH + 1, SEGMENT):
        part = data[base:base + SEGMENT + LENGTH - 1]
        sums = _sums(part)
        at = np.arange(len(part) - GRAM + 1)
        grams = _hashes(sums, at, at + GRAM)
        places = np.uint64((1 << 25) - 1)  # of equal hashes the leftmost is the anchor
        anchor = (_least_in_windows((grams & ~places) | at.astype(np.uint64),
                                    LENGTH - GRAM + 1) & places).astype(np.int64)
        first = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
        last = np.r_[first[1:], len(anchor)] - 1
        own = _hashes(sums, first, last + LENGTH) ^ (last - first).astype(np.uint64)
        out.append((_mix(grams[anchor[first]]).view(np.int64), own.view(np.int64),
                    first + base, (last - first + 1).astype(np.int32)))
    return tuple(np.concatenate(column) for column in zip(*out)) if out else ()


def _stretch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            found = []
            part = batch.slice(at, 1000)
            for order, row, data in zip(part.column("doc_order").to_pylist(),
                                        part.column("row_id").to_pylist(), part.column("data")):
                if columns := stretches(np.frombuffer(data.as_buffer(), np.uint8)):
                    anchor, own, start, n = columns
                    found.append((anchor, own, np.full(len(n), order), np.full(len(n), row), start, n))
            if found:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(c)) for c in zip(*found)],
                    names=["anchor", "stretch", "doc_order", "row_id", "start", "n_starts"])


def _cut_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each listed stretch of a text, one row per stretch."""
    for batch in batches:
        for order, row, data, wanted in zip(
                batch.column("doc_order").to_pylist(), batch.column("row_id").to_pylist(),
                batch.column("data"), batch.column("wanted").to_pylist()):
            text = memoryview(data.as_buffer())
            rows = [(w["anchor"], w["hot"], order, row, w["start"], w["n_starts"],
                     bytes(text[w["start"]:w["start"] + w["n_starts"] + LENGTH - 1]))
                    for w in wanted]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), (
                    pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.binary()))],
                names=["anchor", "hot", "doc_order", "row_id", "start", "n_starts", "data"])


def suffix_ranks(data: np.ndarray, length: int = LENGTH) -> np.ndarray:
    """For every position the rank of its next ``length`` bytes, by prefix doubling.

    The end of the data is followed by zeros.
    """
    padded = np.r_[data, np.zeros(8, np.uint8)].astype(np.uint64)
    keys = np.zeros(len(data), np.uint64)
    for k in range(8):
        keys = (keys << np.uint64(8)) | padded[k:k + len(data)]
    ranks, known = np.unique(keys, return_inverse=True)[1].astype(np.uint64), 8
    while known < length:
        step = min(known, length - known)
        behind = np.r_[ranks[step:] + np.uint64(1), np.zeros(min(step, len(data)), np.uint64)]
        ranks = np.unique((ranks << np.uint64(32)) | behind[:len(data)],
                          return_inverse=True)[1].astype(np.uint64)
        known += step
    return ranks


def matched_starts(data: np.ndarray, starts: np.ndarray, keep_first: bool) -> np.ndarray:
    """Which of the ascending ``starts`` have an earlier match, or any if no first one is kept.

    In suffix order, equal strings stand together with their positions rising, so the previous
    smaller position is the neighbour before and any later match the neighbour behind.
    """
    ranks = suffix_ranks(data)[starts]
    order = np.argsort(ranks, kind="stable")
    equal = np.diff(ranks[order].astype(np.int64)) == 0
    found = np.r_[False, equal] if keep_first else np.r_[False, equal] | np.r_[equal, False]
    out = np.empty(len(starts), bool)
    out[order] = found
    return out


def _spans_of(rows: np.ndarray, starts: np.ndarray) -> pa.Table:
    """Consecutive starts of one text as one span of bytes."""
    new = np.r_[True, (np.diff(starts) != 1) | (np.diff(rows) != 0)] if len(rows) else np.empty(0, bool)
    first = np.flatnonzero(new)
    last = np.r_[first[1:], len(rows)][:len(first)] - 1
    return pa.table({"row_id": rows[first], "start": starts[first], "end": starts[last] + LENGTH})


def _match_group(keep_first: bool):
    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by([(k, "ascending") for k in PLACE]).combine_chunks()
        texts = group.column("data").to_pylist()
        n = group.column("n_starts").to_numpy().astype(np.int64)
        begins = np.cumsum([0] + [len(text) for text in texts])[:-1]
        step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        found = matched_starts(np.frombuffer(b"".join(texts), np.uint8),
                               np.repeat(begins, n) + step, keep_first)
        return _spans_of(np.repeat(group.column("row_id").to_numpy(), n)[found],
                         (np.repeat(group.column("start").to_numpy(), n) + step)[found])
    return run


def _string_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash for every single string of the stretches."""
    for batch in batches:
        for anchor, order, row, start, n, data in zip(*(batch.column(c).to_pylist() for c in (
                "anchor", *PLACE, "n_starts", "data"))):
            at = np.arange(n)
            own = _hashes(_sums(np.frombuffer(data, np.uint8)), at, at + LENGTH)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(n, anchor)), pa.array(own.view(np.int64)),
                 pa.array(np.full(n, order)), pa.array(np.full(n, row)), pa.array(start + at)],
                names=["anchor", "string", *PLACE])


def repeated_spans(docs: DataFrame, phases: Phases, keep_first: bool = True) -> DataFrame:
    """``row_id, start, end``: bytes covered by repeated strings, spans may overlap.

    With ``keep_first`` the first place of every string, by ``PLACE``, stays out. ``docs`` has
    ``doc_order``, ``row_id`` (unique) and ``data``.
    """
    own = phases.keep(docs.mapInArrow(_stretch_batches, STRETCHES), "stretches")
    kinds = phases.keep(own.groupBy("anchor", "stretch").agg(
        F.count("*").alias("n"), F.min(F.struct(*PLACE, "n_starts")).alias("first")),
        "kinds")
    again = own.join(kinds.where("n > 1"), ["anchor", "stretch"])
    if keep_first:
        again = again.where("row_id != first.row_id OR start != first.start")
    again = again.select("row_id", "start", (F.col("start") + F.col("n_starts") - 1 + LENGTH
                                             ).alias("end"))

    groups = kinds.groupBy("anchor").agg(F.count("*").alias("size")).where("size > 1")
    wanted = kinds.join(groups, "anchor").groupBy("first.row_id").agg(F.collect_set(F.struct(
        "anchor", (F.col("size") > GROUP_STRETCHES).alias("hot"), "first.start", "first.n_starts")
    ).alias("wanted"))
    cut = phases.keep(docs.join(wanted, "row_id").select(
        "doc_order", "row_id", "data", "wanted").mapInArrow(
        _cut_stretches, "anchor long, hot boolean, doc_order long, row_id long, start long, "
                        "n_starts int, data binary"), "open_stretches")
    batches = max(1, cut.count() // BATCH_STRETCHES)
    near = cut.where("NOT hot").groupBy(F.pmod(F.xxhash64("anchor"), F.lit(batches))).applyInArrow(
        _match_group(keep_first), "row_id long, start long, end long")

    strings = cut.where("hot").mapInArrow(
        _string_batches, "anchor long, string long, doc_order long, row_id long, start long")
    place = F.struct(*PLACE)
    repeated = strings.groupBy("anchor", "string").agg(
        F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    hot = strings.join(repeated, ["anchor", "string"])
    if keep_first:
        hot = hot.where(place != F.col("first"))
    return again.unionAll(near).unionAll(hot.select(
        "row_id", "start", (F.col("start") + LENGTH).alias("end")))


def _remove_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for data, spans in zip(batch.column("data"), batch.column("spans").to_pylist()):
            data, kept, at, n_spans, reach = data.as_py(), [], 0, 0, -1
            for start, end in sorted((s["start"], min(s["end"], len(data))) for s in spans or []):
                if start > reach:
                    n_spans += 1
                if start > at:
                    kept.append(data[at:start])
                at = reach = max(at, end)
            kept = b"".join([*kept, data[at:]])
            rows.append((len(data), len(data) - len(kept), n_spans, kept))
        if rows:
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, zip(*rows))],
                names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_bytes(docs: DataFrame, keep_first: bool = True) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``docs``.

    ``kept`` holds the remaining UTF-8 bytes, which may cut a character. Strings are judged on
    the input. Null texts count as empty, texts shorter than ``LENGTH`` stay as they are. The
    first place of a string is in the smallest ``doc_id``, null last; rows that share one are
    separate texts.
    """
    phases = Phases(docs.sparkSession, "repeated_bytes")
    rows = numbered(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), phases)
    data = rows.select("row_id", "doc.doc_id", "doc.text").select(
        "row_id", "doc_id", text_or_empty().cast("binary").alias("data"))
    spans = repeated_spans(data.select(
        F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc_order"), "row_id", "data"),
        phases, keep_first).groupBy("row_id").agg(
        F.collect_set(F.struct("start", "end")).alias("spans"))
    return data.join(spans, "row_id", "left").select("doc_id", "data", "spans").mapInArrow(
        _remove_batches,
        "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def documents_without_shared_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document when all strings that occur more than once go."""
    kept = remove_repeated_bytes(read_table(spark, folder, "documents"), keep_first=False)
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))
