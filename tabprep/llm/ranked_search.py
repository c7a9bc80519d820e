"""Find the highest-ranked documents for every query text, exactly.

Documents are reduced to the terms that any query holds. The reduced documents of a block are
sorted by their terms, rarest first, so that those with the same rare terms share a path of a
tree. Every node knows the most that each term occurs below it and the smallest length factor,
which bounds every score below it, so a query only descends where a document can still rank.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabprep.llm.tables import Phases, text_or_empty
from tabprep.llm.text_batches import slices, text_bytes, texts_of
from tabprep.sources.tables import read_table

BEST = 20
QUERY_BYTES = 2_000_000  # query texts searched in one pass, which bounds their terms in memory
TREE_DOCUMENTS = 4096
TREE_CELLS = 16_000_000  # documents of a tree times different query terms, at most
LEAF_DOCUMENTS = 16
# Letters and digits keep their bytes, A-Z in lower case; other ASCII characters become spaces.
# Bytes of characters beyond ASCII are part of a term.
TERM_BYTES = np.frombuffer(
    bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower(), np.uint8)


@dataclass
class Query:
    item: int
    terms: np.ndarray  # numbers of its different terms
    weights: np.ndarray  # of each term, times its occurrences in the query


def split_terms(texts: pa.StringArray) -> pa.ListArray:
    """The terms of each text, with empty ones where separators meet."""
    data, bounds = text_bytes(texts)
    return pc.split_pattern(texts_of(TERM_BYTES[data], bounds), " ")


def term_vectors(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """``doc_id, n_terms, terms, counts``: how often each term of the vocabulary occurs."""
    known = pa.array(vocabulary, pa.string())
    width = max(1, len(vocabulary))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            lists = split_terms(part.column("text"))
            starts = lists.offsets.to_numpy()
            real = pc.not_equal(lists.values, "").to_numpy(zero_copy_only=False)
            codes = pc.fill_null(pc.index_in(lists.values, known), -1).to_numpy().astype(np.int64)
            owner = np.repeat(np.arange(part.num_rows), np.diff(starts))
            pairs, counts = np.unique((owner * width + codes)[codes >= 0], return_counts=True)
            bounds = pa.array(np.searchsorted(pairs, np.arange(part.num_rows + 1) * width), pa.int32())
            yield pa.RecordBatch.from_arrays([
                part.column("doc_id"), pa.array(np.add.reduceat(real.astype(np.int64), starts[:-1])),
                pa.ListArray.from_arrays(bounds, pa.array(pairs % width, pa.int32())),
                pa.ListArray.from_arrays(bounds, pa.array(counts, pa.int32()))],
                names=["doc_id", "n_terms", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_or_empty()).mapInArrow(
        run, "doc_id long, n_terms long, terms array<int>, counts array<int>")


def _gain(counts: np.ndarray, length_factors: np.ndarray) -> np.ndarray:
    """What terms add to a score before weighting: more the more often they occur."""
    counts = counts.astype(np.int64)
    return 1_000_000_000 * counts // (1000 * counts + 12 * length_factors[:, None])


class DocumentTree:
    """A tree over documents given by their terms, which are numbered from the rarest on.

    A node is a range of the sorted documents. It is split where their paths part, unless it is
    small or all its paths are equal.
    """

    def __init__(self, documents: pa.RecordBatch, numbers: np.ndarray):
        sizes = pc.list_value_length(documents.column("terms")).to_numpy()
        owner = np.repeat(np.arange(len(sizes)), sizes)
        terms = numbers[documents.column("terms").flatten().to_numpy()]
        rarest_first = np.lexsort((terms, owner))
        paths = np.split(terms[rarest_first].astype(">u4"), np.cumsum(sizes)[:-1])
        keys = [path.tobytes() for path in paths]
        order = np.array(sorted(range(len(keys)), key=keys.__getitem__), np.int64)

        self.path_sizes = sizes[order]
        self.shared = np.zeros(len(order), np.int64)  # terms shared with the document before
        for at, (a, b) in enumerate(zip(order, order[1:]), 1):
            size = min(sizes[a], sizes[b])
            differ = paths[a][:size] != paths[b][:size]
            self.shared[at] = differ.argmax() if differ.any() else size
        counts = np.zeros((len(order), len(numbers)), np.int32)
        counts[owner, terms] = documents.column("counts").flatten().to_numpy()
        self.counts = counts[order]
        self.length_factors = documents.column("length_factor").to_numpy()[order]
        ids = documents.column("doc_id").take(pa.array(order))
        self.unnamed = ids.is_null().to_numpy(zero_copy_only=False)
        self.ids = pc.fill_null(ids, 0).to_numpy()
        self._children: dict[tuple[int, int], tuple | None] = {}

    def children(self, low: int, high: int) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
        """Where a node's children begin, their maxima of counts, and least length factors."""
        if (low, high) not in self._children:
            shared, parts = self.shared[low + 1:high], None
            if high - low > LEAF_DOCUMENTS and shared.min() < self.path_sizes[low:high].max():
                starts = np.r_[0, np.flatnonzero(shared == shared.min()) + 1]
                parts = (low + starts, np.maximum.reduceat(self.counts[low:high], starts, axis=0),
                         np.minimum.reduceat(self.length_factors[low:high], starts))
            self._children[low, high] = parts
        return self._children[low, high]

    def search(self, query: Query, best: list[tuple[int, bool, int]], size: int) -> None:
        """Merge documents into the ``size`` best ones of a query so far, by negative score and id."""
        least = lambda: -best[-1][0] if len(best) == size else 1
        waiting = [(0, len(self.ids), math.inf)]
        while waiting:
            low, high, bound = waiting.pop()
            if bound < least():
                continue
            parts = self.children(low, high)
            if parts:
                starts, counts, factors = parts
                bounds = _gain(counts[:, query.terms], factors) @ query.weights
                ends = np.r_[starts[1:], high]
                waiting += [(int(starts[k]), int(ends[k]), int(bounds[k]))
                            for k in np.argsort(bounds, kind="stable") if bounds[k] >= least()]
                continue
            scores = _gain(self.counts[low:high, query.terms], self.length_factors[low:high]) @ query.weights
            own = np.flatnonzero(scores >= least())
            own = own[np.lexsort((self.ids[low + own], self.unnamed[low + own], -scores[own]))][:size]
            best[:] = sorted(best + [(-int(scores[k]), bool(self.unnamed[low + k]), int(self.ids[low + k]))
                                     for k in own])[:size]


def _searcher(queries: list[Query], numbers: np.ndarray, size: int) -> Callable:
    documents = max(LEAF_DOCUMENTS, min(TREE_DOCUMENTS, TREE_CELLS // len(numbers)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list[tuple[int, bool, int]]] = [[] for _ in queries]
        for batch in batches:
            for start in range(0, batch.num_rows, documents):
                tree = DocumentTree(batch.slice(start, documents), numbers)
                for query, own in zip(queries, best):
                    tree.search(query, own, size)
        rows = [(query.item, None if unnamed else doc_id, -score)
                for query, own in zip(queries, best) for score, unnamed, doc_id in own]
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)],
                                             names=["item", "doc_id", "score"])
    return run


def _search_block(docs: DataFrame, texts: dict[int, str], phases: Phases, size: int) -> DataFrame | None:
    """``item, doc_id, score`` with at least the ``size`` best documents for each query text."""
    lists = split_terms(pa.array(texts.values(), pa.string())).to_pylist()
    held = {item: Counter(filter(None, terms)) for item, terms in zip(texts, lists)}
    vocabulary = sorted(set().union(*held.values()))
    if not vocabulary:
        return None
    name = str(min(texts))
    vectors = phases.keep(term_vectors(docs, vocabulary), f"vectors_{name}")
    n_docs, n_all = vectors.where("n_terms > 0").agg(F.count("*"), F.sum("n_terms")).first()
    found_in = np.zeros(len(vocabulary), np.int64)
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        found_in[term] = n

    numbers = np.empty(len(vocabulary), np.int64)
    numbers[np.argsort(found_in, kind="stable")] = np.arange(len(vocabulary))
    places = {term: place for place, term in enumerate(vocabulary)}
    weights = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1))) for n in found_in.tolist()]
    queries = [Query(item, numbers[[places[term] for term in terms]],
                     np.array([n * weights[places[term]] for term, n in terms.items()], np.int64))
               for item, terms in held.items() if terms]
    factor = F.expr(f"75 + (25 * n_terms * {n_docs}) div {n_all or 1}").alias("length_factor")
    return phases.keep(vectors.where(F.size("terms") > 0).select("doc_id", factor, "terms", "counts").mapInArrow(
        _searcher(queries, numbers, size), "item long, doc_id long, score long"), f"found_{name}")


def search(docs: DataFrame, items: DataFrame, size: int = BEST) -> DataFrame:
    """``item_id, rank, doc_id, score`` of the ``size`` highest-ranked documents of every item.

    Equal scores rank by ``doc_id``, rows without one last. Repeated rows of ``docs`` are each
    ranked. Equal rows of ``items`` count once; an ``item_id`` with several texts has a ranking
    for each. Items without terms, null and empty ones included, and documents that share no
    term with an item give no rows. Items are searched in blocks of ``QUERY_BYTES`` of text, so
    any number of them fits into memory; each block reads all documents.
    """
    phases = Phases(docs.sparkSession, "ranked_search")
    asked = phases.keep(items.select("item_id", text_or_empty()).distinct().withColumn(
        "item", F.monotonically_increasing_id()), "items")
    found, texts, waiting = [], {}, 0
    for row in asked.select("item", "text").toLocalIterator():
        if texts and waiting + len(row.text) > QUERY_BYTES:
            found.append(_search_block(docs, texts, phases, size))
            texts, waiting = {}, 0
        texts[row.item] = row.text
        waiting += len(row.text)
    if texts:
        found.append(_search_block(docs, texts, phases, size))
    none = phases.spark.createDataFrame([], "item long, doc_id long, score long")
    ranking = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return reduce(DataFrame.unionAll, filter(None, found), none).withColumn(
        "rank", F.row_number().over(ranking)).where(F.col("rank") <= size).join(
        asked, "item").select("item_id", "rank", "doc_id", "score")


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that rank highest for every benchmark item."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
