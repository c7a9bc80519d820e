"""Tokenize documents and pack them into sequences of a fixed number of tokens.

Documents longer than a sequence are cut; everything else stays whole. Pieces are dealt out by
hash into blocks of bounded size. A block is packed by best fit and then improved by local
search: a document is moved, exchanged for another one, or one for two, between underfull
sequences whenever that raises the sum of squared fills, so full ones fill up and others empty.
What is still underfull in all blocks is packed once more together.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabprep.llm.tables import Phases, text_or_empty
from tabprep.sources.tables import read_table

CAPACITY = 1024
BLOCK_PIECES = 4096
END_ID = 2
VOCABULARY = "byte_bpe_50k.tiktoken"
SPECIAL = {"<|endoftext|>": 50256}
SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
# A single space between two other characters always starts a new token. Texts with a space
# beside other white space are tokenized in one go.
_WHITE = r"[\s\x0b\x1c-\x1f\x{85}\p{Z}]"
SPACE_BY_WHITE = f" {_WHITE}|{_WHITE} "
SLICE_BYTES = 8_000_000
KNOWN_CHUNKS = 500_000  # ids of so many different words are remembered between calls


@lru_cache(maxsize=2)
def _encoding(folder: str) -> tiktoken.Encoding:
    with open(os.path.join(folder, VOCABULARY), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks,
                             special_tokens=SPECIAL)


@lru_cache(maxsize=2)
def _known(folder: str) -> dict[str, bytes]:
    return {}


def _encode_all(chunks: list[str], folder: str) -> list[bytes]:
    """The ids of each chunk as 32-bit numbers."""
    encoding, known = _encoding(folder), _known(folder)
    if len(known) > KNOWN_CHUNKS:
        known.clear()
    out = []
    for chunk in chunks:
        ids = known.get(chunk)
        if ids is None:
            ids = array("I", encoding.encode(chunk, allowed_special="all") if "<|" in chunk
                        else encoding.encode_ordinary(chunk)).tobytes()
            if len(chunk) < 64:
                known[chunk] = ids
        out.append(ids)
    return out


def token_ids(texts: pa.StringArray, folder: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all texts one after another, each text ended by ``END_ID``, and where each begins.

    Different words are encoded once per call and their ids copied to every occurrence.
    """
    whole = pc.match_substring_regex(texts, SPACE_BY_WHITE)
    lists = pc.split_pattern(pc.if_else(whole, "", texts), " ")
    words = pc.dictionary_encode(lists.values)
    firsts = [text if own else text.partition(" ")[0]
              for text, own in zip(texts.to_pylist(), whole.to_pylist())]
    chunks = _encode_all([" " + word for word in words.dictionary.to_pylist()] + firsts, folder)
    chunks.append(array("I", [END_ID]).tobytes())

    bounds = lists.offsets.to_numpy()
    codes = words.indices.to_numpy().astype(np.int64)
    codes[bounds[:-1]] = len(words.dictionary) + np.arange(len(texts))
    codes = np.insert(codes, bounds[1:], len(chunks) - 1)
    sizes = np.fromiter(map(len, chunks), np.int64, len(chunks)) // 4
    ids = np.frombuffer(b"".join(chunks), np.uint32)
    ends = np.cumsum(sizes[codes])
    at = np.arange(ends[-1]) + np.repeat(
        (np.cumsum(sizes) - sizes)[codes] - (ends - sizes[codes]), sizes[codes])
    return ids[at], np.r_[0, ends][bounds + np.arange(len(bounds))]


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    sizes = np.cumsum(pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        done = sizes[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(sizes, done + SLICE_BYTES, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def document_pieces(docs: DataFrame, tokenizer_folder: str, capacity: int = CAPACITY) -> DataFrame:
    """``doc_id, piece, start, length, ids`` with ``ids`` as little-endian 32-bit numbers.

    A document has its ids and ``END_ID``, a null or empty text ``END_ID`` alone. If it is
    longer than ``capacity``, all pieces but the first have ``capacity`` ids.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch):
                ids, begins = token_ids(part.column("text"), tokenizer_folder)
                rows = []
                for doc, a, b in zip(part.column("doc_id").to_pylist(), begins[:-1], begins[1:]):
                    cuts = [a, *range(a + ((b - a) % capacity or capacity), b, capacity), b]
                    rows += [(doc, k, x - a, y - x, ids[x:y].tobytes())
                             for k, (x, y) in enumerate(zip(cuts, cuts[1:]))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows), (
                        pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                    names=["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty()).mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary")


class Sequences:
    """Sequences being filled, with lookups of the underfull ones by what they could give."""

    def __init__(self, lengths: list[int], capacity: int):
        self.lengths, self.capacity = lengths, capacity
        self.held: list[list[int]] = []
        self.fill: list[int] = []
        self.given: dict[int, set[int]] = defaultdict(set)  # size given away -> sequences
        self._best_fit()

    def _best_fit(self) -> None:
        by_room, rooms = defaultdict(list), 0  # rooms: a bit for every amount of free room
        for item in sorted(range(len(self.lengths)), key=self.lengths.__getitem__, reverse=True):
            size = self.lengths[item]
            fitting = rooms >> size
            if fitting:
                room = size + (fitting & -fitting).bit_length() - 1
                own = by_room[room].pop()
                if not by_room[room]:
                    rooms ^= 1 << room
            else:
                room, own = self.capacity, len(self.held)
                self.held.append([])
                self.fill.append(0)
            self.held[own].append(item)
            self.fill[own] += size
            by_room[room - size].append(own)
            rooms |= 1 << (room - size)

    def _gifts(self, own: int) -> dict[int, tuple[int, ...]]:
        """Sizes that the sequence can give away as one or two documents."""
        items = {self.lengths[i]: i for i in self.held[own]}
        twice = {self.lengths[i]: i for i in reversed(self.held[own])}
        gifts = {self.lengths[i] + self.lengths[j]: (i, j)
                 for i, j in combinations(items.values(), 2)}
        gifts |= {2 * size: (items[size], i) for size, i in twice.items() if i != items[size]}
        return gifts | {size: (i,) for size, i in items.items()}

    def _offer(self, own: int, add: bool) -> None:
        for size in self._gifts(own):
            (self.given[size].add if add else self.given[size].discard)(own)

    def _improve(self, own: int) -> bool:
        """Make the exchange that fills this sequence most, if one raises the squared fills."""
        free, best = self.capacity - self.fill[own], None
        for out_size, out in [(0, ()), *self._gifts(own).items()]:
            for size in range(out_size + free, out_size + (best[0] if best else 0), -1):
                gain = size - out_size
                other = next((o for o in self.given.get(size, ())
                              if o != own and self.fill[own] + gain > self.fill[o]), None)
                if other is not None:
                    gift = self._gifts(other)[size]
                    if len(out) < 2 or len(gift) < 2:
                        best = (gain, out, other, gift)
                        break
        if best is None:
            return False
        gain, out, other, gift = best
        for changed in (own, other):
            self._offer(changed, False)
        self.held[own] = [i for i in self.held[own] if i not in out] + list(gift)
        self.held[other] = [i for i in self.held[other] if i not in gift] + list(out)
        self.fill[own] += gain
        self.fill[other] -= gain
        for changed in (own, other):
            if self.fill[changed] < self.capacity:
                self._offer(changed, True)
        return True

    def search(self) -> None:
        """Exchange until no exchange raises the sum of squared fills."""
        underfull = [own for own, fill in enumerate(self.fill) if fill < self.capacity]
        for own in underfull:
            self._offer(own, True)
        changed = True
        while changed:
            changed = False
            for own in sorted(underfull, key=self.fill.__getitem__, reverse=True):
                while 0 < self.fill[own] < self.capacity and self._improve(own):
                    changed = True


def pack(pieces: DataFrame, phases: Phases, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; other columns are carried along.

    Needs ``doc_id``, ``piece`` and ``length`` of 1 to ``capacity``. An empty table stays empty.
    """
    columns = [c for c in pieces.columns if c not in ("sequence_id", "offset", "fill", "block")]
    schema = pieces.select(*columns).withColumns({
        c: F.lit(0).cast("long") for c in ("sequence_id", "offset", "fill")}).schema

    def packed(frame: DataFrame, least: int, step: int) -> DataFrame:
        blocks = max(1, -(-frame.count() // BLOCK_PIECES))

        def pack_block(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values(["doc_id", "piece"], kind="stable", ignore_index=True)
            lengths = rows["length"].tolist()
            sequences = Sequences(lengths, capacity)
            sequences.search()
            places = np.empty((len(rows), 3), np.int64)
            for own, items in enumerate(sequences.held):
                ends = list(accumulate(lengths[i] for i in items))
                for item, end in zip(items, ends):
                    places[item] = (2 * key[0] + step << 20) + own, end - lengths[item], ends[-1]
            rows[["sequence_id", "offset", "fill"]] = places
            return rows[schema.names]

        return frame.select(
            *columns, *[F.lit(0).cast("long").alias(c) for c in ("sequence_id", "offset", "fill")],
            F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)).alias("block")
        ).groupBy("block").applyInPandas(pack_block, schema)

    pieces = phases.keep(pieces.select(*columns), "pieces")
    first = phases.keep(packed(pieces, capacity, 0), "first")
    again = packed(first.where(F.col("fill") < capacity), capacity, 1)
    return first.where(F.col("fill") == capacity).unionAll(again).drop("fill")


def pack_documents(docs: DataFrame, tokenizer_folder: str, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document with its token ids and its place in a sequence.

    Only lengths go through the packing; the token ids are joined to their places once.
    """
    phases = Phases(docs.sparkSession, "packing")
    pieces = phases.keep(document_pieces(docs, tokenizer_folder, capacity).withColumn(
        "row_id", F.monotonically_increasing_id()), "token_ids")
    places = pack(pieces.select("row_id", "doc_id", "piece", "length"), phases, capacity)
    return pieces.join(places.select("row_id", "sequence_id", "offset"), "row_id").drop("row_id")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its token ids."""
    pieces = document_pieces(read_table(spark, folder, "documents"), os.environ["TOKENIZER_DIR"])
    pieces = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(pieces, Phases(spark, "packing"))
