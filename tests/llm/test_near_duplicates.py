"""Near-duplicate classes against all pairs."""
import numpy as np
import pytest

from tabprep.llm import near_duplicates as N


def test_classes_match_all_pairs(docs, texts):
    rows = sorted({k: t or "" for k, t in texts}.items())
    runs = [N.shingles(own) for own in N.word_hashes([t for _, t in rows])]
    name = {k: k for k, _ in rows}
    for i, (a, _) in enumerate(rows):
        for j in range(i):
            if N.aligned_similarity(runs[i], runs[j]) >= N.SIMILARITY:
                low, high = sorted((name[a], name[rows[j][0]]))
                name = {k: low if v == high else v for k, v in name.items()}
    got = dict(map(tuple, N.near_duplicate_classes(docs).collect()))
    assert got == name
    assert got[2] == got[3] == 1 and got[5] == 5


def test_alignment_respects_order():
    a, b = np.arange(100, dtype=np.uint64), np.arange(100, 200, dtype=np.uint64)
    there, back = np.r_[a, b], np.r_[b, a]
    assert N.aligned_similarity(there, there) == 1.0
    assert N.aligned_similarity(there, back) < N.SIMILARITY
    assert N.in_order(there, back, 200, 200) == 100


@pytest.mark.parametrize("seed", range(20))
def test_banded_alignment_equals_full_alignment(seed):
    r = np.random.default_rng(seed)
    a, b = r.integers(0, 6, 30), r.integers(0, 6, 26)
    best = np.zeros((31, 27), int)
    for i in range(30):
        for j in range(26):
            best[i + 1, j + 1] = best[i, j] + 1 if a[i] == b[j] else max(best[i, j + 1], best[i + 1, j])
    full = best[-1, -1]
    assert N.in_order(a, b, 30 - full, 26 - full) == full


def test_keeps_one_of_each_class(docs, no_docs):
    kept = N.keep_first_of_class(docs)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert 1 in ids and not {2, 3} & ids and {4, 5, 6, 7, 8, 9, 10} <= ids
    assert N.near_duplicate_classes(no_docs).count() == 0


def test_keeps_one_row_of_repeated_and_missing_ids(spark):
    one, two, three = (" ".join(f"{word}{i}" for i in range(40)) for word in ("a", "b", "c"))
    rows = [(1, one), (1, one), (1, one), (1, two), (None, one), (None, three), (None, three),
            (None, None), (2, ""), (2, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(map(str, map(tuple, N.keep_first_of_class(docs).collect())))
    assert kept == sorted(map(str, [(1, one), (1, two), (None, three), (None, None), (2, "")]))
