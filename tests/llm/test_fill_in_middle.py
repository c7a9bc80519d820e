"""Rearranged texts against a plain rearrangement, and the exact way back."""
import random
import re
from hashlib import sha256

from tabprep.llm import fill_in_middle as M
from tabprep.llm import text_batches


def plainly(doc_id, text, seed=7, moved=100, suffix_first=50):
    """New text, form, lines, and characters of prefix and middle."""
    text = text or ""
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= moved:
        return text, "plain", len(lines), None, None
    a, b = sorted(x % (len(lines) + 1) for x in h[:2])
    p, m, s = "".join(lines[:a]), "".join(lines[a:b]), "".join(lines[b:])
    if h[3] % 100 < suffix_first:
        return f"<S>{s}<P>{p}<M>{m}", "spm", len(lines), len(p), len(m)
    return f"<P>{p}<S>{s}<M>{m}", "psm", len(lines), len(p), len(m)


def made_up_rows():
    r = random.Random(2)
    parts = ["a", "é", "日本", "\n", "\n", "\r\n", "😀 word", "<P", ">", "<", "S>", "<S", " "]
    rows = [(i, "".join(r.choices(parts, k=r.randint(0, 40)))) for i in range(400)]
    return rows + [(None, "x\ny\nz"), (-5, None), (7, "has <M> inside"), (7, "line\n" * 30), (8, "\n")]


def test_rearranged_texts_and_their_way_back(spark, docs, monkeypatch):
    monkeypatch.setattr(text_batches, "SLICE_BYTES", 500)
    rows = made_up_rows() + [(r.doc_id, r.text) for r in docs.collect()]
    table = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, restored string")
    for options in ({}, {"moved_percent": 60, "suffix_first_percent": 10, "seed": 3}):
        got = M.restore_texts(M.fill_in_middle(table, **options)).collect()
        wanted = [(d, *plainly(d, t, options.get("seed", 7), options.get("moved_percent", 100),
                               options.get("suffix_first_percent", 50)), t or "") for d, t in rows]
        key = lambda row: tuple(map(str, row))
        assert sorted(map(tuple, got), key=key) == sorted(wanted, key=key)


def test_no_rows(no_docs):
    assert M.restore_texts(M.fill_in_middle(no_docs)).count() == 0
