"""Predict the language of texts from their words, backing off to parts of words.

A word seen in training scores by its logarithmic frequency in every language. An unseen word
falls back to its character n-grams of the greatest length of which any is known.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprep.llm.tables import Phases, text_or_empty
from tabprep.sources.tables import read_table

NO_LETTERS = r"[^\p{L}]+"
LONGEST_GRAM = 5
TRAINING_TEXTS = 5_000  # of each language about so many labelled texts are used, picked by hash
KNOWN_PARTS = 150_000  # the most frequent words, and as many n-grams, are kept
OWN_PARTS = 50_000  # besides those, the most frequent ones of each language
SLICE_BYTES = 8_000_000
CACHED_WORDS = 100_000  # scores of so many unseen words are remembered between calls
UNKNOWN = "und"


class LanguageModel:
    """Log frequencies per language of frequent words and n-grams.

    ``words`` and ``grams`` tell the row of each in its table of log frequencies.
    """

    def __init__(self, languages: list[str], words: dict[str, int], word_logs: np.ndarray,
                 grams: dict[str, int], gram_logs: np.ndarray):
        self.languages = languages
        self.words, self.word_logs, self.grams, self.gram_logs = words, word_logs, grams, gram_logs
        self._cache: dict[str, np.ndarray] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_cache": {}}

    def word_scores(self, word: str) -> np.ndarray:
        known = self.words.get(word)
        if known is not None:
            return self.word_logs[known]
        padded = f" {word} "
        for size in range(min(LONGEST_GRAM, len(padded)), 0, -1):
            found = [g for i in range(len(padded) - size + 1)
                     if (g := self.grams.get(padded[i:i + size])) is not None]
            if found:
                return self.gram_logs[found].mean(axis=0)
        return np.zeros(len(self.languages), np.float32)

    def scores(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Per text the number of words and the summed scores of every language."""
        lists = pc.split_pattern_regex(pc.utf8_lower(texts), NO_LETTERS)
        words = pc.dictionary_encode(lists.values)
        if len(self._cache) > CACHED_WORDS:
            self._cache.clear()
        own = np.zeros((len(words.dictionary), len(self.languages)), np.float32)
        for i, word in enumerate(words.dictionary.to_pylist()):
            if word:
                score = self._cache.get(word)
                if score is None:
                    score = self.word_scores(word)
                    if word not in self.words:
                        self._cache[word] = score
                own[i] = score
        codes, starts = words.indices.to_numpy(), lists.offsets.to_numpy()[:-1]
        real = pc.not_equal(words.dictionary, "").to_numpy(zero_copy_only=False)
        return (np.add.reduceat(real[codes].astype(np.int64), starts),
                np.add.reduceat(own[codes].astype(np.float64), starts, axis=0))


def train(labelled: DataFrame, texts: int = TRAINING_TEXTS) -> LanguageModel:
    """A model from the ``text`` and ``lang`` of rows that have both.

    Each language gives up to about ``texts`` texts, so a rare one is learnt from all it has.
    Words and n-grams are counted by Spark; only the most frequent ones reach the driver.
    """
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = labelled.groupBy("lang").count().collect()
    if not sizes:
        return LanguageModel([], {}, np.empty((0, 0)), {}, np.empty((0, 0)))
    shares = F.create_map(*[F.lit(x) for lang, n in sizes for x in (lang, texts / n)])
    picked = labelled.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000))
                            < F.element_at(shares, F.col("lang")) * 1_000_000)
    phases = Phases(labelled.sparkSession, "language_id")
    words = picked.select("lang", F.explode(F.split(F.lower("text"), NO_LETTERS)).alias("part")
                          ).where("part != ''").groupBy("lang", "part").agg(F.count("*").alias("n"))
    words = phases.keep(words, "words")
    padded = F.concat(F.lit(" "), "part", F.lit(" "))
    sizes = F.sequence(F.lit(1), F.least(F.lit(LONGEST_GRAM), F.length(padded)))
    grams = words.select("lang", "n", F.explode(F.flatten(F.transform(sizes, lambda size: (
        F.transform(F.sequence(F.lit(1), F.length(padded) - size + 1),
                    lambda at: F.substring(padded, at, size)))))).alias("part")).groupBy("lang", "part").agg(F.sum("n").alias("n"))
    grams = phases.keep(grams, "grams")

    languages = sorted(row.lang for row in words.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([], {}, np.empty((0, 0)), {}, np.empty((0, 0)))

    def logs(counts: DataFrame, name: str) -> tuple[dict[str, int], np.ndarray]:
        totals = dict(counts.groupBy("lang").agg(F.sum("n")).collect())
        size = np.array([totals[lang] for lang in languages], float)
        each = [F.sum(F.when(F.col("lang") == lang, F.col("n")).otherwise(0)).alias(f"n{i}")
                for i, lang in enumerate(languages)]
        place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "part"))
        parts = phases.keep(counts.withColumn("place", place).groupBy("part").agg(
            F.sum("n").alias("n"), F.min("place").alias("place"), *each), name)
        kept = parts.orderBy(F.desc("n"), "part").limit(KNOWN_PARTS).unionAll(
            parts.where(F.col("place") <= OWN_PARTS)).drop("n", "place").distinct().toArrow()
        values = np.column_stack([column.to_numpy() for column in kept.columns[1:]])
        rows = {part: row for row, part in enumerate(kept.column("part").to_pylist())}
        return rows, np.log((values + 0.5) / size).astype(np.float32)

    # Lengths of n-grams share one table, so their logarithms compare only within a length.
    return LanguageModel(languages, *logs(words, "known_words"), *logs(grams, "known_grams"))


def predict(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row, from the whole ``text`` alone.

    ``und`` with score 0 for texts without a letter, null and empty ones included. ``score``
    is the share of the predicted language after the evidence is tempered by text length.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        names = np.array([*own.languages, UNKNOWN], dtype=object)
        for batch in batches:
            sizes = np.cumsum(pc.binary_length(batch.column("text")).to_numpy())
            cuts = np.flatnonzero(np.diff(sizes // SLICE_BYTES)) + 1
            for a, b in zip([0, *cuts], [*cuts, batch.num_rows]):
                if a == b:
                    continue
                part = batch.slice(a, b - a)
                best, share = np.full(b - a, len(own.languages)), np.zeros(b - a)
                if own.languages:
                    n, total = own.scores(part.column("text"))
                    total /= np.sqrt(np.maximum(n, 1))[:, None]
                    odds = np.exp(total - total.max(axis=1, keepdims=True))
                    best = np.where(n > 0, total.argmax(axis=1), len(own.languages))
                    share = np.where(n > 0, 1 / odds.sum(axis=1), 0.0)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(names[best], pa.string()), pa.array(share)],
                    names=["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty()).mapInArrow(
        run, "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document; a third of them is held out of training."""
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3 == 1).alias("held_out")
    docs = read_table(spark, folder, "documents")
    model = train(docs.where(~held_out).select("doc_id", "text", "lang"))
    return predict(docs, model).select("doc_id", held_out, "lang_pred", "score")
