"""Near-duplicate texts by Order MinHash and alignment.

Each text becomes a list of five-word shingles, labelled by occurrence. A sketch is a few
shingles with the smallest hash values, kept in text order, so it reflects edits and not only
shared vocabulary. Texts that agree in one of the sketches are candidates; an alignment of
their shingles in text order decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.components import components
from tabprep.llm.tables import Phases, numbered, text_or_empty
from tabprep.sources.tables import read_table

WORD = re.compile(r"\w+")
SHINGLE = 5
SIMILARITY = 0.8
# At similarity 0.8 a sketch of 3 agrees with probability of about 0.8 ** 3; all 16 differ for
# one pair in 100,000.
SKETCH_SIZE = 3
SKETCHES = 16
# Enough for texts of about a thousand words; with much longer ones the bits rule out fewer pairs.
PARITY_BITS = 1024
_ODD = np.random.default_rng(7).integers(1, 2**63, size=(2, SKETCHES), dtype=np.uint64) | 1
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def word_hashes(texts: list[str]) -> list[np.ndarray]:
    """64-bit hashes of the lower-case words of each text, punctuation left out."""
    words = [WORD.findall(text.lower()) for text in texts]
    flat = np.array([word for own in words for word in own], dtype=object)
    hashes = pd.util.hash_array(flat, categorize=False) if len(flat) else np.empty(0, np.uint64)
    return np.split(hashes, np.cumsum([len(own) for own in words])[:-1]) if texts else []


def shingles(words: np.ndarray, size: int = SHINGLE) -> np.ndarray:
    """A hash for every run of ``size`` words; a shorter text is one shingle, no words none."""
    size = min(size, len(words))
    if not size:
        return np.empty(0, np.uint64)
    out = np.zeros(len(words) - size + 1, np.uint64)
    for k in range(size):
        out = _mix(out * _STEP + words[k:len(out) + k])
    return out


def words_key(words: np.ndarray) -> bytes | None:
    """128 bits that tell different word lists apart; None if there are no words."""
    placed = _mix(words + np.arange(len(words), dtype=np.uint64) * _STEP)
    return np.array([placed.sum(dtype=np.uint64), np.bitwise_xor.reduce(placed)]).tobytes() if len(
        words) else None


def labelled(hashes: np.ndarray) -> np.ndarray:
    """The hashes with the number of the occurrence mixed in, so that repeats differ."""
    order = np.argsort(hashes, kind="stable")
    ranked = hashes[order]
    new = np.r_[True, ranked[1:] != ranked[:-1]] if len(ranked) else np.empty(0, bool)
    if new.all():
        return hashes
    place = np.arange(len(ranked))
    occurrence = np.empty(len(ranked), np.uint64)
    occurrence[order] = place - np.maximum.accumulate(np.where(new, place, 0))
    return np.where(occurrence > 0, _mix(hashes + occurrence * _STEP), hashes)


def parity_bits(own: np.ndarray) -> np.ndarray:
    """Per bit, whether an odd number of labelled shingles falls on it.

    Two texts differ in at least as many shingles as in bits, whatever their size.
    """
    odd = np.bincount((own >> np.uint64(5)).astype(np.int64) % PARITY_BITS, minlength=PARITY_BITS)
    return np.packbits((odd & 1).astype(np.uint8)).view(np.int64)


def order_sketches(own: np.ndarray) -> np.ndarray:
    """Per sketch one value for its smallest labelled shingles in text order."""
    out = []
    size = min(SKETCH_SIZE, len(own))
    for rows in np.array_split(np.arange(SKETCHES), max(1, SKETCHES * len(own) // 2_000_000)):
        ranks = (own[None, :] ^ _ODD[0][rows, None]) * _ODD[1][rows, None]
        least = (np.argpartition(ranks, size - 1, axis=1)[:, :size] if size < len(own)
                 else np.tile(np.arange(size), (len(rows), 1)))
        picked, value = own[np.sort(least, axis=1)], _ODD[0][rows]
        for k in range(size):
            value = _mix(value * _STEP + picked[:, k])
        out.append(value)
    return np.concatenate(out)


def _sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            words = word_hashes(part.column("text").to_pylist())
            runs = [labelled(shingles(own)) for own in words]
            values = [order_sketches(r).view(np.int64) if len(r) else np.empty(0, np.int64)
                      for r in runs]
            bits = [parity_bits(r) for r in runs]
            yield pa.RecordBatch.from_arrays([
                part.column("row_id"), part.column("doc_id"),
                pa.array([words_key(own) for own in words], pa.binary()),
                pa.array([len(own) for own in runs], pa.int64()),
                pa.array(values, pa.list_(pa.int64())), pa.array(bits, pa.list_(pa.int64()))],
                names=["row_id", "doc_id", "words_key", "n_shingles", "sketches", "parity"])


def in_order(a: np.ndarray, b: np.ndarray, most_skipped_a: int, most_skipped_b: int) -> int:
    """Longest common subsequence of two sequences within a band of diagonals.

    An alignment that skips at most so many entries of each side never leaves the band.
    """
    row = np.zeros(len(b) + 1, np.int64)
    for i, value in enumerate(a):
        low = max(0, i - most_skipped_a)
        high = min(len(b), i + most_skipped_b + 1)
        if low >= high:
            continue
        matched = row[low:high] + (b[low:high] == value)
        row[low + 1:high + 1] = np.maximum.accumulate(np.maximum(row[low + 1:high + 1], matched))
        row[high + 1:] = np.maximum(row[high + 1:], row[high])
    return int(row[-1])


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Shingles that match in text order, as a share of all shingles of both texts.

    Below ``least`` the value may be an upper bound or 0.
    """
    total = len(a) + len(b)
    if not len(a) or not len(b) or min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    common, at_a, at_b = np.intersect1d(labelled(a), labelled(b), assume_unique=True,
                                        return_indices=True)
    bound = len(common) / (total - len(common))
    if bound < least or (np.diff(at_b[np.argsort(at_a)]) > 0).all():
        return bound  # matches that are in order already are the best alignment
    need = int(np.ceil(least / (1 + least) * total - 1e-9))
    matched = in_order(a, b, len(a) - need, len(b) - need)
    return matched / (total - matched)


def _verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        kept = []
        for start in range(0, batch.num_rows, 200):
            part = batch.slice(start, 200)
            left, right = part.column("text_a").to_pylist(), part.column("text_b").to_pylist()
            texts = list(dict.fromkeys(left + right))
            runs = dict(zip(texts, map(shingles, word_hashes(texts))))
            kept += [start + i for i, (x, y) in enumerate(zip(left, right))
                     if aligned_similarity(runs[x], runs[y]) >= SIMILARITY]
        yield batch.select(["a", "b"]).take(pa.array(kept, pa.int64()))


def _similar(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a > b`` whose texts are similar."""
    side = lambda k: texts.select(F.col("row_id").alias(k), F.col("text").alias(f"text_{k}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").select(
        "a", "b", "text_a", "text_b").mapInArrow(_verify_batches, "a long, b long")


def _may_be_similar(x: str, y: str) -> Column:
    """False only for pairs that cannot reach the similarity, by size and by parity bits."""
    n_x, n_y = F.col(f"{x}.n_shingles"), F.col(f"{y}.n_shingles")
    differ = sum((F.bit_count(F.get(f"{x}.parity", F.lit(i)).bitwiseXOR(
        F.get(f"{y}.parity", F.lit(i)))) for i in range(PARITY_BITS // 64)), F.lit(0))
    return (F.least(n_x, n_y) >= SIMILARITY * F.greatest(n_x, n_y)) & (
        differ <= (1 - SIMILARITY) / (1 + SIMILARITY) * (n_x + n_y) + 1e-6)


def _rows_in(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The ``rows`` whose ``row_id`` occurs in ``wanted``.

    The wanted ids are joined as bitmaps of 32,768 ids each, which stay small enough for a
    broadcast much longer than the ids, so the texts need no shuffle.
    """
    bitmaps = wanted.groupBy(F.bitmap_bucket_number("row_id").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("row_id")).alias("bits"))
    bit = F.bitmap_bit_position("row_id").cast("int")
    byte = F.conv(F.hex(F.expr("substring(bits, cast(bit div 8 as int) + 1, 1)")), 16, 10).cast("int")
    return rows.withColumns({"bucket": F.bitmap_bucket_number("row_id"), "bit": bit}).join(
        bitmaps, "bucket").where(F.getbit(byte, F.col("bit") % 8) == 1).select(*rows.columns)


def _classify(rows: DataFrame, phases: Phases) -> DataFrame:
    """``row_id, doc_id, class_id, kept`` for every row of ``numbered``.

    Texts with equal words form one class at once. Of the different texts in a bucket (those
    that share a sketch) each is compared with the one that has the most bucket mates. What then still lies in
    another component of the same bucket is compared with every member of the others that size
    and parity bits do not rule out, so no similar candidate pair is left out, and the members
    of one component are never all paired.
    """
    plain = rows.select("row_id", "doc.doc_id", "doc.text").withColumn("text", text_or_empty())
    sketches = phases.keep(plain.mapInArrow(
        _sketch_batches, "row_id long, doc_id long, words_key binary, n_shingles long, "
                         "sketches array<long>, parity array<long>"),
        "sketches")
    firsts = phases.keep(sketches.where("words_key IS NOT NULL").groupBy("words_key", "n_shingles")
                         .agg(F.min("row_id").alias("first_row")), "firsts")
    distinct = sketches.join(firsts.select(F.col("first_row").alias("row_id")), "row_id", "left_semi")
    members = distinct.select("row_id", F.posexplode("sketches").alias("k", "value"))
    buckets = members.groupBy("k", "value").agg(F.count("*").alias("size")).where("size > 1")
    members = phases.keep(members.join(buckets, ["k", "value"]), "shared_sketches")
    central = members.groupBy("row_id").agg(F.sum("size").alias("mates"))
    hubs = members.join(central, "row_id").groupBy("k", "value").agg(
        F.max_by("row_id", F.struct("mates", "row_id")).alias("hub"))
    members = phases.keep(members.drop("size").join(hubs, ["k", "value"]), "members")

    texts = phases.keep(_rows_in(plain.select("row_id", "text"), members), "texts")
    stars = members.where("row_id != hub").select(
        F.greatest("row_id", "hub").alias("a"), F.least("row_id", "hub").alias("b")).distinct()
    linked = components(_similar(stars, texts), phases, "stars")

    named = members.join(linked.withColumnRenamed("a", "row_id"), "row_id", "left").select(
        "k", "value", "row_id", "hub", F.coalesce("b", "row_id").alias("part"))
    parts = named.groupBy("k", "value", "part").agg(F.count("*").alias("n"))
    largest = parts.groupBy("k", "value").agg(
        F.max_by("part", F.struct("n", "part")).alias("largest"), F.count("*").alias("n_parts"))
    split = phases.keep(named.join(largest.where("n_parts > 1"), ["k", "value"]), "split_buckets")
    sizes = distinct.select("row_id", "n_shingles", "parity")
    named = phases.keep(split.join(sizes, "row_id"), "split_members")
    x, y = named.where("part != largest").alias("x"), named.alias("y")
    rest = x.join(y, ["k", "value"]).where(
        (F.col("x.part") != F.col("y.part"))
        & (F.col("x.row_id") != F.col("x.hub")) & (F.col("y.row_id") != F.col("y.hub"))
        & _may_be_similar("x", "y")
    ).select(F.greatest("x.row_id", "y.row_id").alias("a"),
             F.least("x.row_id", "y.row_id").alias("b")).distinct()
    rest = phases.keep(rest, "rest")
    linked = components(linked.unionAll(_similar(rest, texts)), phases, "all")

    classes = firsts.join(linked.withColumnRenamed("a", "first_row"), "first_row", "left").select(
        "words_key", "n_shingles", F.coalesce("b", "first_row").alias("part"))
    # Wordless texts are alike only under the same doc_id.
    placed = phases.keep(
        sketches.select("row_id", "doc_id", "words_key", "n_shingles")
        .join(classes, ["words_key", "n_shingles"], "left").select(
            "row_id", "doc_id",
            F.when(F.col("part").isNotNull(), "words").when(F.col("doc_id").isNotNull(), "document")
            .otherwise("row").alias("kind"), F.coalesce("part", "doc_id", "row_id").alias("part")),
        "placed")
    heads = phases.keep(placed.groupBy("kind", "part").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_id")).alias("head")), "heads")
    return placed.join(heads, ["kind", "part"]).select(
        "row_id", "doc_id", F.col("head.doc_id").alias("class_id"),
        (F.col("row_id") == F.col("head.row_id")).alias("kept"))


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """``doc_id, class_id`` for every row; a class is named by its smallest document.

    Null, empty and wordless texts are a class of their own for each document. A ``doc_id`` that
    repeats with different texts can be in several classes; a class without any ``doc_id`` has
    no name. An empty table gives no rows.
    """
    phases = Phases(docs.sparkSession, "near_duplicates")
    return _classify(numbered(docs.select("doc_id", "text"), phases), phases).select(
        "doc_id", "class_id")


def keep_first_of_class(docs: DataFrame) -> DataFrame:
    """One row of each near-duplicate class, with the columns of ``docs``."""
    phases = Phases(docs.sparkSession, "near_duplicates")
    rows = numbered(docs, phases)
    return rows.join(_classify(rows, phases).where("kept"), "row_id", "left_semi").select("doc.*")


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document, and whether it is the one to keep."""
    phases = Phases(spark, "near_duplicates")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return _classify(numbered(docs, phases), phases).select("doc_id", "class_id", "kept")
