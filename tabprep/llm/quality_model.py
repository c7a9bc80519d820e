"""Score the quality of texts with a factorisation machine.

The features of a text are its hashed words, the levels of some statistics of its structure, and
those of numbers known about it. Besides a weight each, features have a short vector, and every
pair of them adds the product of its vectors to the score. Half the square of the summed vectors
less the summed squares gives all pairs at once, in time linear in the number of features.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.tables import text_or_empty
from tabprep.llm.text_batches import slices, text_bytes, texts_of
from tabprep.sources.tables import read_table

TRAINING_TEXTS = 10_000  # about so many labelled texts are used, picked by hash
WORD_FEATURES = 1 << 14
LEVELS = 32  # of each statistic; the first one stands for a missing value
STATISTICS = 8
FACTORS = 4
STEPS, STEP_SIZE = 80, 0.1
GOOD = 0.3  # least score of a good text

_CHARS = [chr(b) for b in range(128)]
_KINDS = {  # bytes of each kind of character; those that continue a character are of none
    "characters": [b < 128 or b >= 192 for b in range(256)],
    "capitals": [c.isupper() for c in _CHARS] + [False] * 128,
    "digits": [c.isdigit() for c in _CHARS] + [False] * 128,
    "symbols": [c.isprintable() and not c.isalnum() and c not in " .,'" for c in _CHARS] + [False] * 128,
}
_LOWER_WORDS = np.frombuffer(
    bytes(32 if b < 128 and chr(b).isspace() else b for b in range(256)).lower(), np.uint8)


@dataclass
class Features:
    """Places and values of all features, one text after another, and whose they are."""
    owner: np.ndarray
    place: np.ndarray
    value: np.ndarray
    n_texts: int


def _different(parts: pa.ListArray, codes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The different codes of each list: whose they are, and the codes."""
    owner = np.repeat(np.arange(len(parts)), np.diff(parts.offsets.to_numpy()))
    pairs = np.unique((owner * size + codes)[codes >= 0])
    return pairs // size, pairs % size


def text_features(texts: pa.StringArray, known: list[np.ndarray]) -> Features:
    """Features of texts, and of numbers known about each text, NaN where missing."""
    data, bounds = text_bytes(texts)
    n = len(texts)
    count = lambda kind: np.diff(np.r_[0, np.cumsum(np.array(_KINDS[kind])[data])][bounds])
    per_text = lambda owner: np.bincount(owner, minlength=n)

    words = pc.split_pattern(texts_of(_LOWER_WORDS[data], bounds), " ")
    coded = pc.dictionary_encode(words.values)
    names = np.array(coded.dictionary.to_pylist(), dtype=object)
    buckets = (pd.util.hash_array(names, categorize=False) % WORD_FEATURES).astype(np.int64)
    buckets[names == ""] = -1
    codes = coded.indices.to_numpy()
    n_words = per_text(np.repeat(np.arange(n), np.diff(words.offsets.to_numpy()))[buckets[codes] >= 0])
    owner, place = _different(words, buckets[codes], WORD_FEATURES)
    n_different = per_text(owner)
    lines = pc.split_pattern(texts, "\n")
    line_codes = pc.dictionary_encode(lines.values)
    n_lines = np.diff(lines.offsets.to_numpy())
    different_lines = per_text(_different(
        lines, line_codes.indices.to_numpy().astype(np.int64), len(line_codes.dictionary))[0])

    some = lambda x: np.maximum(x, 1)
    chars = count("characters")
    statistics = [
        np.log2(n_words + 1), 20 * count("capitals") / some(chars), 50 * count("digits") / some(chars),
        50 * count("symbols") / some(chars), chars / some(n_words), 2 * np.log2(n_words / n_lines + 1),
        20 * n_different / some(n_words), 20 * different_lines / n_lines,
        *(np.log2(np.maximum(x, 0) + 1) for x in known)]
    levels = np.stack([np.nan_to_num(np.minimum(np.floor(x) + 1, LEVELS - 1)) for x in statistics], 1)
    places = WORD_FEATURES + np.arange(len(statistics)) * LEVELS + levels.astype(np.int64)
    return Features(np.r_[owner, np.repeat(np.arange(n), len(statistics))], np.r_[place, places.ravel()],
                    np.r_[1 / np.sqrt(n_different[owner]), np.ones(places.size)], n)


class FactorisationMachine:
    def __init__(self, n_features: int):
        self.bias = np.zeros(1)
        self.weights = np.zeros(n_features)
        self.vectors = np.random.default_rng(1).normal(0, 0.05, (FACTORS, n_features))

    def _sums(self, x: Features) -> tuple[np.ndarray, np.ndarray]:
        """The log odds of every text, and its summed vectors."""
        total = lambda each: np.bincount(x.owner, each, x.n_texts)
        parts = [vector[x.place] * x.value for vector in self.vectors]
        summed = np.array([total(part) for part in parts])
        squares = total(sum(part * part for part in parts))
        return (self.bias + total(self.weights[x.place] * x.value)
                + ((summed ** 2).sum(axis=0) - squares) / 2), summed

    def scores(self, x: Features) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self._sums(x)[0], -30, 30)))

    def fit(self, x: Features, labels: np.ndarray) -> FactorisationMachine:
        """Minimise the logistic loss by steps that adapt to each parameter's gradients.

        Parameters are shrunk the more, the fewer texts there are to learn from.
        """
        if not len(labels):
            return self
        parameters = [self.bias, self.weights, self.vectors]
        means, squares = ([np.zeros_like(p) for p in parameters] for _ in range(2))
        for step in range(1, STEPS + 1):
            odds, summed = self._sums(x)
            error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - labels) / len(labels)
            pull = error[x.owner] * x.value
            back = lambda each: np.bincount(x.place, each, len(self.weights))
            slopes = [error.sum(keepdims=True), back(pull), np.array([
                back(pull * (own[x.owner] - vector[x.place] * x.value))
                for own, vector in zip(summed, self.vectors)])]
            for parameter, slope, mean, square in zip(parameters, slopes, means, squares):
                slope += parameter / len(labels)
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                parameter -= STEP_SIZE * mean / (1 - 0.9 ** step) / (
                    np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
        return self


def _known(names: list[str]) -> list:
    return [F.col(name).cast("double").alias(f"known_{k}") for k, name in enumerate(names)]


def _batch_features(part: pa.RecordBatch) -> Features:
    known = [part.column(name).to_numpy(zero_copy_only=False)
             for name in part.schema.names if name.startswith("known_")]
    return text_features(part.column("text"), known)


def train(labelled: DataFrame, metadata: list[str], texts: int = TRAINING_TEXTS) -> FactorisationMachine:
    """A model from the ``text``, 0/1 ``label`` and numeric ``metadata`` columns of rows with a label.

    Up to about ``texts`` rows are used. Without any the model scores every text near 0.5.
    """
    rows = labelled.where("label IS NOT NULL")
    share = texts / max(1, rows.count())
    picked = rows.where(F.pmod(F.xxhash64(text_or_empty()), F.lit(1_000_000)) < share * 1_000_000)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            x = _batch_features(part)
            order = np.argsort(x.owner, kind="stable")
            bounds = pa.array(np.r_[0, np.cumsum(np.bincount(x.owner, minlength=x.n_texts))], pa.int32())
            yield pa.RecordBatch.from_arrays([
                part.column("label"), pa.ListArray.from_arrays(bounds, pa.array(x.place[order], pa.int32())),
                pa.ListArray.from_arrays(bounds, pa.array(x.value[order], pa.float32()))],
                names=["label", "places", "values"])

    examples = picked.select(F.col("label").cast("double").alias("label"), text_or_empty(), *_known(metadata)
                             ).mapInArrow(run, "label double, places array<int>, values array<float>").toArrow()
    places, values = (examples.column(name).combine_chunks() for name in ("places", "values"))
    owner = np.repeat(np.arange(len(places)), pc.list_value_length(places).to_numpy())
    return FactorisationMachine(WORD_FEATURES + LEVELS * (STATISTICS + len(metadata))).fit(
        Features(owner, places.flatten().to_numpy(), values.flatten().to_numpy().astype(float), len(places)),
        examples.column("label").to_numpy())


def score(docs: DataFrame, model: FactorisationMachine, metadata: list[str]) -> DataFrame:
    """``doc_id, score`` for every row: how likely the whole text is of good quality.

    Null texts count as empty, and empty ones have a score like any other. A missing number in
    ``metadata`` is a level of its own. Other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(shared.value.scores(_batch_features(part)))],
                names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty(), *_known(metadata)
                       ).mapInArrow(run, "doc_id long, score double")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document; a fifth of them is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    marked = labels.select("doc_id", F.col("quality").alias("label"))
    model = train(docs.where(~held_out).join(marked, "doc_id"), ["n_chars"])
    return score(docs, model, ["n_chars"]).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))
