"""Rearrange texts so that a model learns to fill in a missing middle, and restore them.

A text is cut at line ends into a prefix, a middle and a suffix, which are written with a marker
before each and the middle last. All texts of a batch are moved at once: differences between the
shifts of neighbouring parts, summed up over the bytes, tell where every byte goes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.tables import text_or_empty
from tabprep.llm.text_batches import slices, text_bytes, texts_of
from tabprep.sources.tables import read_table

# In the order prefix, suffix, middle; all of one length, starting with "<" and ending with ">".
MARKERS = (b"<P>", b"<S>", b"<M>")
MARK = len(MARKERS[0])
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
SEED = 7


def _markers(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where markers begin, and the number of the text that holds each."""
    at = np.flatnonzero((data[:-2] == ord("<")) & (data[2:] == ord(">"))
                        & np.isin(data[1:-1], [mark[1] for mark in MARKERS]))
    owner = np.searchsorted(bounds, at, "right") - 1
    inside = at + MARK <= bounds[owner + 1]
    return at[inside], owner[inside]


def _places(begins: np.ndarray, targets: np.ndarray, size: int) -> np.ndarray:
    """Where each of ``size`` bytes lies after the runs from ``begins`` on move to ``targets``."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, begins, np.diff(targets - begins, prepend=0))
    return np.arange(size) + np.cumsum(steps[:-1])


def _line_cuts(data: np.ndarray, bounds: np.ndarray, draws: list[np.ndarray]):
    """The number of lines of each text, and its two cuts as byte places."""
    breaks = np.flatnonzero(data == ord("\n"))
    before = np.searchsorted(breaks, bounds)
    begins, ends = bounds[:-1], bounds[1:]
    unended = (ends > begins) & (data[ends - 1] != ord("\n")) if len(data) else ends > begins
    lines = np.diff(before) + unended
    cuts = np.sort(np.stack([draw % (lines + 1) for draw in draws]), axis=0)
    ended = before[:-1] + cuts - 1  # the line break that ends the last line before the cut
    place = np.where(ended < before[1:], np.r_[breaks, 0][np.minimum(ended, len(breaks))] + 1, ends)
    return lines, np.where(cuts > 0, place, begins)


def _rearrange(batch: pa.RecordBatch) -> pa.RecordBatch:
    texts = batch.column("text")
    data, bounds = text_bytes(texts)
    begins, ends = bounds[:-1], bounds[1:]
    draws = [batch.column(f"cut_{k}").to_numpy() for k in (1, 2)]
    lines, (first, second) = _line_cuts(data, bounds, draws)
    plain = batch.column("left_plain").to_numpy(zero_copy_only=False) | (begins == ends)
    plain[_markers(data, bounds)[1]] = True
    suffix_first = batch.column("suffix_first").to_numpy(zero_copy_only=False)
    first, second = np.where(plain, ends, first), np.where(plain, ends, second)
    n_prefix, n_suffix = first - begins, ends - second

    new_bounds = np.r_[0, np.cumsum(ends - begins + np.where(plain, 0, 3 * MARK))]
    start = new_bounds[:-1]
    to_prefix = start + np.where(plain, 0, MARK + np.where(suffix_first, MARK + n_suffix, 0))
    to_suffix = start + MARK + np.where(suffix_first, 0, MARK + n_prefix)
    to_middle = start + 3 * MARK + n_prefix + n_suffix
    out = np.empty(new_bounds[-1], np.uint8)
    out[_places(np.stack([begins, first, second], 1).ravel(),
                np.stack([to_prefix, to_middle, to_suffix], 1).ravel(), len(data))] = data
    for mark, place in zip(MARKERS, (to_prefix, to_suffix, to_middle)):
        out[place[~plain, None] + np.arange(-MARK, 0)] = np.frombuffer(mark, np.uint8)

    chars = np.r_[0, np.cumsum((data & 0xC0) != 0x80)]
    forms = np.where(plain, PLAIN, np.where(suffix_first, SUFFIX_FIRST, PREFIX_FIRST))
    return pa.RecordBatch.from_arrays([
        batch.column("doc_id"), texts_of(out, new_bounds), pa.array(forms.tolist(), pa.string()),
        pa.array(lines, pa.int64()), pa.array(chars[first] - chars[begins], pa.int64(), mask=plain),
        pa.array(chars[second] - chars[first], pa.int64(), mask=plain)],
        names=["doc_id", "text", "form", "n_lines", "prefix_chars", "middle_chars"])


def _restore(texts: pa.StringArray, forms: pa.StringArray) -> pa.StringArray:
    """The original texts, gathered from the rearranged ones by their markers and forms."""
    data, bounds = text_bytes(texts)
    begins, ends = bounds[:-1], bounds[1:]
    moved = pc.not_equal(forms, PLAIN).to_numpy(zero_copy_only=False)
    at, owner = _markers(data, bounds)
    at = at[moved[owner]].reshape(-1, 3)
    swapped = pc.equal(forms, SUFFIX_FIRST).to_numpy(zero_copy_only=False)[moved]
    sizes = np.stack([at[:, 1] - at[:, 0], at[:, 2] - at[:, 1], ends[moved] - at[:, 2]], 1) - MARK

    # Parts in the order of the original text; a plain text is all prefix.
    source, length = np.stack([begins, ends, ends], 1), np.zeros((len(texts), 3), np.int64)
    length[:, 0] = ends - begins
    order = np.where(swapped[:, None], [1, 2, 0], [0, 2, 1])
    source[moved] = np.take_along_axis(at + MARK, order, 1)
    length[moved] = np.take_along_axis(sizes, order, 1)
    part_ends = np.cumsum(length)
    places = _places(part_ends - length.ravel(), source.ravel(), int(part_ends[-1]))
    return texts_of(data[places], np.r_[0, part_ends[2::3]])


def fill_in_middle(docs: DataFrame, moved_percent: int = 100, suffix_first_percent: int = 50,
                   seed: int = SEED) -> DataFrame:
    """``doc_id, text, form, n_lines, prefix_chars, middle_chars`` for every row.

    ``form`` tells the order of the parts in the new ``text``: ``psm``, ``spm``, or ``plain`` for
    an unchanged text, which has no parts. Null and empty texts, and texts that hold a marker
    already, stay plain. Cuts and form are drawn from a hash of seed and ``doc_id`` (a null one
    counts as empty), so equal ids are cut alike. Other columns are not read.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)

    def draw(k: int) -> Column:
        return F.conv(F.substring("digest", 8 * k + 1, 8), 16, 10).cast("long")

    drawn = docs.select("doc_id", text_or_empty(), digest.alias("digest")).select(
        F.col("doc_id").cast("long").alias("doc_id"), "text", draw(0).alias("cut_1"), draw(1).alias("cut_2"),
        (draw(2) % 100 >= moved_percent).alias("left_plain"),
        (draw(3) % 100 < suffix_first_percent).alias("suffix_first"))
    return drawn.mapInArrow(
        lambda batches: map(_rearrange, slices(batches)),
        "doc_id long, text string, form string, n_lines long, prefix_chars long, middle_chars long")


def restore_texts(rearranged: DataFrame) -> DataFrame:
    """``rearranged`` with the original text in a new last column ``restored``.

    Needs ``text`` and ``form`` alone. A column that is called ``restored`` already is replaced.
    """
    rest = rearranged.drop("restored")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            restored = _restore(part.column("text"), part.column("form"))
            yield pa.RecordBatch.from_arrays([*part.columns, restored],
                                             names=[*part.schema.names, "restored"])

    return rest.mapInArrow(run, rest.withColumn("restored", F.lit("")).schema)


def rearranged_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How every document was rearranged, with digests of the new text and the restored one."""
    done = restore_texts(fill_in_middle(read_table(spark, folder, "documents")))
    return done.select("doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("text", 256).alias("output_sha256"),
                       F.sha2("restored", 256).alias("restored_sha256"))
