"""A table that streaming batches revise, stored in slices with a list of their live parts.

Structured Streaming's file sink only appends, so a keyed table that batches revise needs its
own commit step. The table is cut into slices by a column that is a function of the key (a
calendar month, say), and every writer puts its rows into a folder of its own:

    <root>/data/<writer>/slice=<s>/part-*.parquet   rows of slice s, at most one per key
    <root>/manifest/<number>                        last batch, and the live parts of every slice
    <root>/leases/<reader>                          parts that a reader still uses

The next manifest is created under its number in one step, which is the commit; a writer that
finds it taken applies its change to the newer one. A batch either replaces slices or appends a
part to them. If a table has a key, a reader takes the latest row of each key from a slice with
several parts, and compaction merges them into one. A batch whose id is not newer than the last
one was already applied and is skipped, so a batch delivered twice (after a crash between the
sink and the stream's own commit) is applied once.

Manifests hold names of parts, not data, so their size follows the calendar and the number of
batches since the last compaction; only the newest one is read, on the driver.
"""

from __future__ import annotations

import json
import os
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabprep.functions.columns import col
from tabprep.streaming.storage import Storage

SLICE = "slice"
FILE_BYTES = 64 * 1024 * 1024  # a task reads several times as much to write it
KEPT_MANIFESTS = 10  # so a reader that just listed them still finds the newest


@dataclass(frozen=True)
class Manifest:
    number: int = -1
    last_batch: int = -1
    parts: dict[int, tuple[str, ...]] = field(default_factory=dict)

    @classmethod
    def parse(cls, number: int, text: str) -> Manifest:
        content = json.loads(text)
        return cls(number, content["last_batch"], {int(s): tuple(p) for s, p in content["parts"].items()})

    def text(self) -> str:
        return json.dumps({"last_batch": self.last_batch, "parts": self.parts})

    def folders(self) -> set[tuple[str, int]]:
        return {(part, s) for s, parts in self.parts.items() for part in parts}


class SlicedTable:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, slice_of: Callable,
                 key: list[str] | None = None, order: list[str] | None = None):
        """``schema``: columns of the stored rows; ``slice_of(df)``: slice id column (int);
        ``key`` and ``order``: of rows with an equal key the one with the largest order counts."""
        self.spark = spark
        self.root = root
        self.schema = schema
        self.slice_of = slice_of
        self.key, self.order = key, order
        self._storage = Storage(spark)
        self._written: set[tuple[str, int]] = set()  # parts that this object committed or gave up
        self._manifests: set[int] = set()

    @property
    def data_dir(self) -> str:
        return os.path.join(self.root, "data")

    def _path(self, part: str, s: int) -> str:
        return os.path.join(self.data_dir, part, f"{SLICE}={s}")

    def newest(self) -> Manifest:
        folder = os.path.join(self.root, "manifest")
        number = max(map(int, self._storage.sizes(folder)), default=-1)
        return Manifest() if number < 0 else Manifest.parse(
            number, self._storage.read(os.path.join(folder, str(number))))

    def manifest(self) -> tuple[int, dict[int, tuple[str, ...]]]:
        """The last committed batch, or -1, and the live parts of every slice."""
        newest = self.newest()
        return newest.last_batch, newest.parts

    def _commit(self, change: Callable[[Manifest], Manifest | None]) -> bool:
        """Put ``change`` of the newest manifest in its place, unless it is None."""
        while True:
            now = self.newest()
            new = change(now)
            if new is None:
                return False
            if self._storage.create(os.path.join(self.root, "manifest", str(now.number + 1)), new.text()):
                self._manifests.add(now.number + 1)
                return True

    # ---------------------------------------------------------------- reading

    def _frame(self, parts: dict[int, tuple[str, ...]]) -> DataFrame:
        def rows(paths: list[str]) -> DataFrame:
            full = T.StructType([*self.schema.fields, T.StructField(SLICE, T.LongType())])
            frame = self.spark.read.schema(full).parquet(*paths)
            return frame.select(*[col(f.name) for f in self.schema.fields])

        single = [self._path(p[0], s) for s, p in sorted(parts.items()) if len(p) == 1]
        several = [self._path(part, s) for s, p in sorted(parts.items()) if len(p) > 1 for part in p]
        frames = [rows(single)] if single else []
        if several:
            frames.append(latest_per_key(rows(several), self.key, self.order))
        if not frames:
            return self.spark.createDataFrame([], self.schema)
        return frames[0] if len(frames) == 1 else frames[0].unionAll(frames[1])

    def read(self, slices=None) -> DataFrame:
        """The committed table, or only the given slices of it."""
        parts = self.newest().parts
        return self._frame(parts if slices is None else {s: p for s, p in parts.items() if s in set(slices)})

    @contextmanager
    def reading(self) -> Iterator[DataFrame]:
        """The committed table, whose files stay until the block ends, whatever is compacted."""
        lease = os.path.join(self.root, "leases", uuid.uuid4().hex)
        while True:
            now = self.newest()
            self._storage.create(lease, now.text())
            if self.newest().number == now.number:
                break
            self._storage.delete(lease)
        try:
            yield self._frame(now.parts)
        finally:
            self._storage.delete(lease)

    # ---------------------------------------------------------------- writing

    def _write(self, content: DataFrame, part: str) -> set[int]:
        """Write rows by slice into a part; the slices that got any."""
        folder = os.path.join(self.data_dir, part)
        content.select(*[col(f.name) for f in self.schema.fields],
                       self.slice_of(content).cast("bigint").alias(SLICE)
                       ).write.partitionBy(SLICE).parquet(folder)
        return {int(name.partition("=")[2]) for name in self._storage.sizes(folder)}

    def _apply(self, batch_id: int, content: DataFrame, new_parts: Callable) -> bool:
        if batch_id <= self.newest().last_batch:
            return False
        part = f"batch-{batch_id}-{uuid.uuid4().hex}"
        written = self._write(content, part)
        done = self._commit(lambda now: None if batch_id <= now.last_batch else replace(
            now, last_batch=batch_id, parts=new_parts(now.parts, part, written)))
        if done:
            self._written |= {(part, s) for s in written}
        return done

    def commit(self, batch_id: int, content: DataFrame, touched) -> bool:
        """Replace the ``touched`` slices by ``content``, which holds all of their new rows.

        A slice left without rows is no longer live. Returns False when the batch had already
        been committed.
        """
        gone = set(map(int, touched))
        return self._apply(batch_id, content, lambda parts, part, written: {
            s: p for s, p in parts.items() if s not in gone} | {s: (part,) for s in written})

    def append(self, batch_id: int, content: DataFrame) -> bool:
        """Merge ``content``, with at most one row per key, into the table without reading it.

        Returns False when the batch had already been committed.
        """
        return self._apply(batch_id, content, lambda parts, part, written: parts | {
            s: (*parts.get(s, ()), part) for s in written})

    # ---------------------------------------------------------------- upkeep

    def compact(self, file_bytes: int = FILE_BYTES) -> list[int]:
        """Rewrite every slice that has several parts, or more files than its size needs.

        Returns the slices that were rewritten. Readers see the same rows before and after. Parts
        that batches append meanwhile stay beside the merged one. If another compaction was
        faster, its result counts; if this one is interrupted, the table is as it was.
        """
        parts, files = self.newest().parts, {}
        for s, names in parts.items():
            sizes = [size for part in names for size in self._storage.sizes(self._path(part, s)).values()]
            wanted = max(1, -(-sum(sizes) // file_bytes))
            if len(names) > 1 or len(sizes) > wanted:
                files[s] = wanted
        if not files:
            return []
        rows = self._frame({s: parts[s] for s in files})
        first, total = {}, 0
        for s, wanted in files.items():
            first[s], total = total, total + wanted

        def of_slice(numbers: dict[int, int]) -> Column:
            return F.element_at(F.create_map(*[F.lit(x) for pair in numbers.items() for x in pair]),
                                self.slice_of(rows).cast("int"))

        # each file has a task of its own
        spread = F.pmod(F.xxhash64(*[col(c) for c in self.key or self.schema.names]), of_slice(files))
        file = (of_slice(first) + spread).cast("int")
        part = f"compacted-{uuid.uuid4().hex}"
        self._write(rows.repartitionById(total, file), part)

        def merged(now: Manifest) -> Manifest | None:
            swapped = {s: (part, *(p for p in now.parts[s] if p not in parts[s])) for s in files
                       if set(parts[s]) <= set(now.parts.get(s, ()))}
            return replace(now, parts=now.parts | swapped) if swapped else None

        self._commit(merged)
        self._written |= {(part, s) for s in files}
        now = self.newest().parts
        return [s for s in files if part in now.get(s, ())]

    def remove_superseded(self) -> int:
        """Delete parts that neither the table nor a reader needs; returns their number.

        Only parts written through this object are deleted. Those of earlier runs stay, listed by
        ``superseded``.
        """
        own = set(self._written)  # before the manifest is read, so each of them was committed
        now = self.newest()
        unused = own - now.folders() - self._leased()
        for part, s in unused:
            self._storage.delete(self._path(part, s))
        self._written -= unused
        for number in [n for n in self._manifests if n <= now.number - KEPT_MANIFESTS]:
            self._storage.delete(os.path.join(self.root, "manifest", str(number)))
            self._manifests.discard(number)
        return len(unused)

    def _leased(self) -> set[tuple[str, int]]:
        folder = os.path.join(self.root, "leases")
        return {used for name in self._storage.sizes(folder)
                for used in Manifest.parse(0, self._storage.read(os.path.join(folder, name))).folders()}

    def superseded(self) -> list[str]:
        """Folders of parts that neither the table nor a reader needs, whoever wrote them.

        A part that is being written, or was when its writer stopped, is among them.
        """
        needed = self.newest().folders() | self._leased()
        return [self._path(part, s) for part in self._storage.sizes(self.data_dir)
                for s in (int(name.partition("=")[2]) for name in self._storage.sizes(os.path.join(self.data_dir, part)))
                if (part, s) not in needed]


def touched_slices(df: DataFrame, slice_of) -> list[int]:
    """Distinct slice ids of a batch (one per calendar month it covers)."""
    return [int(r[0]) for r in df.select(slice_of(df).alias("_s")).distinct().collect()
            if r[0] is not None]


def latest_per_key(df: DataFrame, keys, order) -> DataFrame:
    """One row per key: the largest ``order`` (descending, left to right). Rows tied on
    the whole order are copies, so which one stays does not matter."""
    w = Window.partitionBy(*[col(k) for k in keys]).orderBy(*[col(c).desc() for c in order])
    return (df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1)
              .drop("_rn"))


def month_of(date_column: str):
    """Slice function: yyyymm of a date column."""
    def slice_of(df: DataFrame):
        return (F.year(col(date_column)) * 100 + F.month(col(date_column))).cast("bigint")
    return slice_of
