"""Quality measures against plain Python counts."""
import re
from collections import Counter

from tabprep.llm import quality_rules as Q


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    n, covered = Counter(windows), set()
    for i, window in enumerate(windows):
        if n[window] > 1:
            covered |= {i, i + 1, i + 2}
    lines = [line for line in text.split("\n") if line.strip(" \t\n\x0b\x0c\r")]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines),
            len(lines) - len(set(lines)), len(covered))


def test_measures_match_plain_counts(docs, texts):
    got = sorted(tuple(r) for r in Q.rule_ledger(docs).select("doc_id", *Q.MEASURES).collect())
    assert got == sorted((k, *counted(t)) for k, t in texts)


def test_policy_keeps_the_same_documents_as_the_ledger(docs):
    by_bits = sorted(r[0] for r in Q.rule_ledger(docs).where(Q.passes("v1")).collect())
    kept = Q.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == by_bits
    assert {1, 3, 8, 10} <= set(by_bits) and not {4, 5, 7, 11, 12, 15} & set(by_bits)


def test_ablation_counts_documents_that_one_rule_alone_rejects(docs):
    names = [name for name, _ in Q.RULES]
    bits = [r.failed_rules for r in Q.rule_ledger(docs).collect()]
    for row in Q.ablations(Q.rule_ledger(docs), "v1").collect():
        bit = 1 << names.index(row["rule"])
        assert row.n_failed == sum(1 for b in bits if b & bit)
        assert row.n_failed_alone == sum(1 for b in bits if b == bit)


def test_empty_table(no_docs):
    assert Q.rule_ledger(no_docs).count() == 0
    assert Q.keep_good(no_docs).count() == 0


def test_columns_named_like_the_measures_stay(docs):
    named = docs.withColumnsRenamed({"source": "measures", "window": "n_words", "lang": "doc"})
    kept = Q.keep_good(named)
    assert kept.columns == named.columns
    assert sorted(map(tuple, kept.collect())) == sorted(map(tuple, Q.keep_good(docs).collect()))
