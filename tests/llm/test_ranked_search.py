"""Rankings against scoring every document for every item."""
import math
import random
import re
from collections import Counter

import pytest

from tabprep.llm import ranked_search as R

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def scored(docs, text, size):
    """Scores and ids of the best documents, by the plain formula."""
    held = [(doc_id, Counter(terms(t))) for doc_id, t in docs]
    n_docs, n_all = sum(bool(c) for _, c in held), sum(c.total() for _, c in held)
    found_in = Counter(term for _, c in held for term in c)
    rows = []
    for doc_id, counts in held:
        m = 75 + 25 * counts.total() * n_docs // max(1, n_all)
        score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * found_in[t] + 1)))
                    * (10**9 * counts[t] // (1000 * counts[t] + 12 * m)) for t in terms(text))
        if score > 0:
            rows.append((-score, doc_id is None, doc_id or 0))
    return [(-score, None if unnamed else doc_id) for score, unnamed, doc_id in sorted(rows)[:size]]


def made_up_docs(n):
    r = random.Random(4)
    words = ["the", "of", "and", "É", "日本", *(f"w{i}" for i in range(60))]
    text = lambda: " ".join(r.choices(words, [40, 30, 20, 5, 5] + [60 / (i + 1) for i in range(60)],
                                      k=r.randint(0, 60)))
    docs = [(i, text()) for i in range(n)]
    docs += [(n + i, "Copied words w50 w51, the w3.") for i in range(60)]  # ties among copies
    return docs + [(None, text()), (None, None), (3, text()), (3, ""), (5, "?!"), (6, "w59 " * 3000)]


@pytest.mark.parametrize("block_bytes, tree_documents", [(2_000_000, 4096), (60, 100)])
def test_rankings(spark, monkeypatch, block_bytes, tree_documents):
    monkeypatch.setattr(R, "QUERY_BYTES", block_bytes)
    monkeypatch.setattr(R, "TREE_DOCUMENTS", tree_documents)
    docs = made_up_docs(600)
    items = [(1, "The w1, w40 of w40!"), (2, "w50-w51"), (3, None), (4, ""), (5, "unheard"), (6, "é É 日本 w59"),
             (None, "and w7"), (1, "The w1, w40 of w40!"), (8, "the")]
    table = spark.createDataFrame([(*d, 1, 2) for d in docs], "doc_id long, text string, score long, item long")
    asked = spark.createDataFrame([(*i, 1) for i in items], "item_id long, text string, rank int")
    got = {}
    for row in R.search(table.repartition(3), asked).orderBy("item_id", "rank").collect():
        got.setdefault(row.item_id, []).append((row.score, row.doc_id))
        assert row.rank == len(got[row.item_id])
    assert got == {item: best for item, text in items if (best := scored(docs, text, 20))}


def test_no_rows(spark, no_docs, docs):
    asked = spark.createDataFrame([(1, "of the"), (2, None)], "item_id long, text string")
    assert R.search(no_docs, asked).count() == 0
    assert R.search(docs, asked.limit(0)).count() == 0
    assert R.search(docs, asked.where("text IS NULL")).count() == 0
