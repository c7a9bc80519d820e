"""Repeated sentence spans and repeated byte strings against plain searches."""
from collections import Counter

import numpy as np
import pytest

from tabprep.llm import repeated_bytes as B
from tabprep.llm import sentence_spans as S
from tabprep.llm.tables import Phases


def test_later_sentence_runs_go_and_the_first_stays(docs, texts, no_docs):
    own = dict(texts)
    got = {r.doc_id: r for r in S.remove_repeated_spans(docs.dropDuplicates(["doc_id"])).collect()}
    seen = set()
    for doc, text in sorted(own.items()):
        text = text or ""
        pieces = S.SENTENCE.findall(text)
        assert "".join(pieces) == text
        bare, gone = [p.strip() for p in pieces], set()
        for i in range(len(bare)):
            run, words, longest = 0, 0, i
            for end, sentence in enumerate(bare[i:], i + 1):
                run, words = hash((run, sentence)), words + len(sentence.split())
                if end - i >= S.LEAST_SENTENCES and words >= S.LEAST_WORDS:
                    longest = end if run in seen else longest
                    seen.add(run)
            gone |= set(range(i, longest))
        assert got[doc].text == "".join(p for i, p in enumerate(pieces) if i not in gone)
    assert got[1].n_removed == 0 and got[2].text == ""
    assert S.remove_repeated_spans(no_docs).count() == 0


def test_the_end_of_a_repeated_passage_goes_too(spark):
    sentence = lambda word, n: " ".join([word] * n) + ". "
    passage = sentence("one", 12) + sentence("two", 8) + sentence("three", 10)
    docs = spark.createDataFrame([(1, passage + "Then this."), (2, passage + "Now that.")],
                                 "doc_id long, text string")
    got = {r.doc_id: r.text for r in S.remove_repeated_spans(docs).collect()}
    assert got == {1: passage + "Then this.", 2: "Now that."}


@pytest.mark.parametrize("keep_first, hot", [(True, 2000), (False, 2000), (True, 1), (False, 1)])
def test_repeated_strings_go(docs, texts, keep_first, hot, monkeypatch):
    monkeypatch.setattr(B, "GROUP_STRETCHES", hot)
    own = {k: (t or "").encode() for k, t in texts}
    strings = Counter(t[i:i + B.LENGTH] for t in own.values() for i in range(len(t) - B.LENGTH + 1))
    got = {r.doc_id: r for r in B.remove_repeated_bytes(
        docs.dropDuplicates(["doc_id"]), keep_first).collect()}
    seen = set()
    for doc, data in sorted(own.items()):
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - B.LENGTH + 1):
            string = data[i:i + B.LENGTH]
            if strings[string] > 1 and (string in seen or not keep_first):
                gone[i:i + B.LENGTH] = True
            seen.add(string)
        assert bytes(got[doc].kept) == bytes(np.frombuffer(data, np.uint8)[~gone]), doc
        assert got[doc].n_removed == gone.sum()


def test_no_strings_in_an_empty_table(no_docs):
    assert B.remove_repeated_bytes(no_docs).count() == 0


def test_rows_without_or_with_a_shared_id_are_separate_texts(spark):
    passage = " ".join(f"word{i}" for i in range(90)) + ". One more sentence. "
    rows = [(None, passage + "Null."), (1, passage + "First."), (1, "Other words. " * 3), (None, None),
            (2, "x" * 300 + passage)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    spans = sorted((r.doc_id or 0, r.text) for r in S.remove_repeated_spans(docs).collect())
    assert spans == [(0, ""), (0, "Null."), (1, "Other words. " * 3), (1, passage + "First."),
                     (2, "x" * 300 + passage)]
    kept = sorted((r.doc_id or 0, bytes(r.kept).decode()) for r in B.remove_repeated_bytes(docs).collect())
    assert kept == [(0, ""), (0, "Null."), (1, "Other words. " * 3), (1, passage + "First."), (2, "x" * 300)]
