"""Remove passages that repeat across texts, judged by runs of consecutive sentences.

A run has at least two sentences and twenty words. The shortest run that starts at each sentence
and the shortest that ends there are hashed and counted over the whole table; together they cover
every sentence of any longer run. Sentences that lie in a repeated run go, except in the run's first
place.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.tables import Phases, numbered, text_or_empty
from tabprep.sources.tables import read_table

# A sentence with what ends it; the pieces of a text joined again are the text.
SENTENCE = re.compile(r"[^.!?\n]*(?:[.!?]+(?=\s|$)|[.!?]+|\n)\s*|[^.!?\n]+")
LEAST_SENTENCES = 2
LEAST_WORDS = 20
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def sentence_runs(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end (exclusive) and hash of the shortest runs that start or end at each sentence.

    White space around sentences is not compared. Each run is given once.
    """
    parts = [part.strip() for part in SENTENCE.findall(text)]
    words = np.cumsum([0] + [len(part.split()) for part in parts])
    places = np.arange(len(parts) + 1)
    ends = np.maximum(np.searchsorted(words, words + LEAST_WORDS), places + LEAST_SENTENCES)
    starts = np.minimum(np.searchsorted(words, words - LEAST_WORDS, side="right") - 1,
                        places - LEAST_SENTENCES)
    forward, back = ends <= len(parts), starts >= 0
    starts, ends = np.divmod(np.unique(np.r_[
        places[forward] * len(places) + ends[forward],
        starts[back] * len(places) + places[back]]), len(places))
    if not len(starts):
        return starts, ends, np.empty(0, np.int64)
    own = pd.util.hash_array(np.array(parts, dtype=object), categorize=False)
    sums = np.r_[np.uint64(0), np.cumsum(own * _powers(len(own), int(_BASE)), dtype=np.uint64)]
    undo = _powers(len(own), pow(int(_BASE), -1, 2**64))
    hashes = (sums[ends] - sums[starts]) * undo[starts] + (ends - starts).astype(np.uint64)
    return starts, ends, (hashes ^ (hashes >> np.uint64(29))).view(np.int64)


def _run_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, 1000):
            part = batch.slice(at, 1000)
            runs = [sentence_runs(text) for text in part.column("text").to_pylist()]
            n = [len(run[0]) for run in runs]
            ids = [pa.array(np.repeat(part.column(k).to_numpy(), n)) for k in ("doc_order", "row_id")]
            start, end, value = (np.concatenate(column) for column in zip(*runs))
            yield pa.RecordBatch.from_arrays(
                [*ids, pa.array(start.astype(np.int32)), pa.array(end.astype(np.int32)),
                 pa.array(value.astype(np.int64))], names=["doc_order", "row_id", "start", "end", "run"])


def _cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            text, spans = text.as_py(), spans.as_py() or []
            if not spans:
                rows.append((len(text), 0, 0, text))
                continue
            parts = SENTENCE.findall(text)
            gone = np.zeros(len(parts) + 1, np.int64)
            for span in spans:
                gone[span["start"]] += 1
                gone[span["end"]] -= 1
            gone = np.cumsum(gone)[:-1] > 0
            kept = "".join(part for part, out in zip(parts, gone) if not out)
            rows.append((len(text), len(text) - len(kept),
                         int(gone[0]) + int((np.diff(gone.astype(np.int8)) > 0).sum()), kept))
        columns = zip(*rows) if rows else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(column, kind) for column, kind in zip(columns, (
                pa.int64(), pa.int64(), pa.int64(), pa.string())))],
            names=["doc_id", "n_chars", "n_removed", "n_spans", "text"])


def remove_repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, n_chars, n_removed, n_spans, text`` for every row; ``text`` is what stays.

    The first place of a run is the one with the smallest ``doc_id``, null last, then the
    earliest row and the earliest place in its text; a repeated row is a later copy like any
    other. Runs are judged on the input, not on what is left of it. Null and empty texts come
    out empty.
    """
    phases = Phases(docs.sparkSession, "sentence_spans")
    rows = numbered(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), phases)
    texts = rows.select("row_id", "doc.doc_id", "doc.text").withColumn("text", text_or_empty())
    runs = phases.keep(texts.select(
        "row_id", F.coalesce("doc_id", F.lit(2**63 - 1)).alias("doc_order"), "text").mapInArrow(
        _run_batches, "doc_order long, row_id long, start int, end int, run long"), "runs")
    place = F.struct("doc_order", "row_id", "start")
    firsts = runs.groupBy("run").agg(F.min(place).alias("first"), F.count("*").alias("n")).where(
        "n > 1").select("run", "first")
    firsts = phases.keep(firsts, "firsts")  # read back, so a hot run can be split in the join
    later = runs.join(firsts, "run").where(place != F.col("first"))
    spans = later.groupBy("row_id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return texts.join(spans, "row_id", "left").select("doc_id", "text", "spans").mapInArrow(
        _cut_batches, "doc_id long, n_chars long, n_removed long, n_spans long, text string")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that already stand in an earlier place."""
    return remove_repeated_spans(read_table(spark, folder, "documents"))
