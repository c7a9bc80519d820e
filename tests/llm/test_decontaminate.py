"""Benchmark windows in documents against a search of every position."""
import re

from tabprep.llm import decontaminate as D

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def searched(text, items):
    own, hit, found = words(text), set(), set()
    for item, item_text in items:
        w = words(item_text)
        for i in range(max(1, len(w) - 9) if w else 0):
            window = w[i:i + 10]
            for at in range(len(own) - len(window) + 1):
                if own[at:at + len(window)] == window:
                    hit |= set(range(at, at + len(window)))
                    found.add(str(item))
    return len(own), len(hit), sorted(found)


def test_hits_match_a_full_search(spark, docs, texts, no_docs):
    passage = " ".join((texts[7][1]).split()[85:120])
    items = [(1, passage), (2, passage.upper()), (10, "ÉCOLE 日本語"), (3, None), (4, "..."),
             (5, "words that stand nowhere at all in these texts, not even once"), (1, "of the of")]
    bench = spark.createDataFrame(items, "item_id long, text string")
    short = [(k, t) for k, t in texts if k != 10]
    got = sorted((r.doc_id, r.n_words, r.n_hit, r.item_ids)
                 for r in D.contamination(docs.where("doc_id != 10"), bench).collect())
    assert got == sorted((k, *searched(t, items)) for k, t in short)
    left = {r.doc_id for r in D.drop_contaminated(docs, bench).collect()}
    assert not {8, 9, 11, 14} & left and {1, 2, 3, 4, 10, 13} <= left
    assert D.contamination(no_docs, bench).count() == 0
    assert D.contamination(docs, bench.limit(0)).where("n_hit > 0").count() == 0


def test_rows_without_or_with_a_shared_id_are_judged_by_their_own_text(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    rows = [(None, f"so {passage} end"), (None, "clean words"), (1, passage), (1, "clean too"), (2, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(5, passage)], "item_id long, text string")
    got = sorted((r.doc_id or 0, r.n_words, r.n_hit) for r in D.contamination(docs, bench).collect())
    assert got == [(0, 2, 0), (0, 14, 12), (1, 2, 0), (1, 12, 12), (2, 0, 0)]
    left = {(r.doc_id, r.text) for r in D.drop_contaminated(docs, bench).collect()}
    assert left == {(None, "clean words"), (1, "clean too"), (2, None)}
