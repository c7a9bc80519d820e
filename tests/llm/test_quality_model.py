"""The factorisation machine against sums over all pairs, and its held-out accuracy."""
import random

import numpy as np
import pyarrow as pa
import pytest

from tabprep.llm import quality_model as Q


def made_up_texts(n):
    """Prose, and three kinds of junk: capitals, symbols and repeated lines."""
    r = random.Random(6)
    words = lambda k: [r.choice(["river", "stone", "été", "walks", "under", "light", "and", "of"])
                       + r.choice(["", "s", "ly", ","]) for _ in range(k)]
    out = []
    for i in range(n):
        own = words(r.randint(20, 90))
        kind = r.choice(["good"] * 5 + ["capitals", "symbols", "lines"])
        text = {"good": " ".join(own), "capitals": "!! ".join(own).upper(),
                "symbols": "### ".join(own), "lines": (" ".join(own[:4]) + "\n") * 30}[kind]
        out.append((i, text, int(kind == "good"), len(text)))
    return out


def test_pairs_in_linear_time():
    texts = pa.array(["One two two.\nOne", "", "ÉTÉ 12 ###"])
    x = Q.text_features(texts, [np.array([3.0, np.nan, 0.0])])
    model = Q.FactorisationMachine(Q.WORD_FEATURES + Q.LEVELS * (Q.STATISTICS + 1))
    model.weights = np.random.default_rng(0).normal(size=len(model.weights))
    for text in range(3):
        own = [(p, v) for o, p, v in zip(x.owner, x.place, x.value) if o == text]
        odds = sum(model.weights[p] * v for p, v in own) + sum(
            model.vectors[:, p] @ model.vectors[:, q] * v * w
            for i, (p, v) in enumerate(own) for q, w in own[:i])
        assert model.scores(x)[text] == pytest.approx(1 / (1 + np.exp(-odds)))
    assert len({p for o, p in zip(x.owner, x.place) if o == 0 and p < Q.WORD_FEATURES}) == 3


def test_held_out_texts(spark, docs, no_docs):
    rows = made_up_texts(900)
    table = spark.createDataFrame(rows, "doc_id long, text string, label int, size long")
    model = Q.train(table.where("doc_id < 600"), ["size"])
    got = {r.doc_id: r.score for r in Q.score(table.where("doc_id >= 600"), model, ["size"]).collect()}
    assert np.mean([(got[i] >= Q.GOOD) == label for i, _, label, _ in rows[600:]]) > 0.97

    odd = Q.score(docs.withColumnRenamed("n_chars", "size"), model, ["size"]).collect()
    assert len(odd) == docs.count() and all(0 <= r.score <= 1 for r in odd)
    assert Q.score(no_docs, model, ["n_chars"]).count() == 0


def test_without_labels_every_score_is_even(spark, docs, no_docs):
    model = Q.train(no_docs.withColumnRenamed("n_chars", "label"), [])
    assert {round(r.score, 1) for r in Q.score(docs, model, []).collect()} == {0.5}
