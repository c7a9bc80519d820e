"""Secret scans over made-up credentials."""
from tabprep.llm import secret_scan as S
from tabprep.llm.tables import Phases

# None of these is a real credential.
KEY = "AKIA" + "Z9" * 8
ROWS = [(1, f"key {KEY} and Password: 'hunter22' end"), (2, f"key {KEY} and Password: 'hunter22' end"),
        (3, "token=ab secret = abcdefgh"), (4, None), (5, "é " + "0f" * 12 + "g"), (6, "token=token:abcdefgh")]


def test_places_and_reuse_of_the_ledger(spark, monkeypatch):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    ledger = Phases(spark, "test_ledger").folder
    found = {r.doc_id: [(S.KINDS[f["kind"]], f["start"], f["end"]) for f in r.findings]
             for r in S.scan_versions(docs, ledger).collect()}
    assert found == {
        1: [("access", 4, 24), ("assign", 29, 48)], 2: [("access", 4, 24), ("assign", 29, 48)],
        3: [("assign", 9, 26)], 4: [], 5: [("hex", 2, 26)], 6: []}
    scanned = S._read_ledger(spark, ledger).count()
    assert scanned == 5  # one text stands twice
    more = docs.unionAll(spark.createDataFrame([(7, "new text")], docs.schema))
    assert S.scan_versions(more, ledger).count() == 7
    assert S._read_ledger(spark, ledger).count() == scanned + 1


def test_masking_keeps_every_row(spark, docs, no_docs):
    own = spark.createDataFrame(ROWS, "doc_id long, text string")
    masked = {r.doc_id: r.text for r in S.mask_secrets(own, Phases(spark, "test_ledger").folder).collect()}
    assert masked[1] == "key [SECRET] and [SECRET]' end"
    assert masked[4] is None and masked[6] == "token=token:abcdefgh"
    clean = S.mask_secrets(docs, Phases(spark, "test_ledger").folder)
    assert sorted(map(str, clean.collect())) == sorted(map(str, docs.collect()))
    assert S.mask_secrets(no_docs, Phases(spark, "test_ledger").folder).count() == 0


def test_every_text_of_a_repeated_or_missing_id_is_masked(spark):
    rows = [(1, f"a {KEY}"), (1, f"some more words, then {KEY}"), (1, "no secret in these words"),
            (None, f"b {KEY}"), (None, "nothing"), (None, None)]
    own = spark.createDataFrame(rows, "doc_id long, text string")
    masked = S.mask_secrets(own, Phases(spark, "test_ledger").folder).collect()
    assert sorted(str((r.doc_id, r.text)) for r in masked) == sorted(
        str((k, t and t.replace(KEY, "[SECRET]"))) for k, t in rows)
    found = S.scan_versions(own, Phases(spark, "test_ledger").folder).collect()
    assert sorted((r.doc_id or 0, len(r.findings)) for r in found) == [
        (0, 0), (0, 0), (0, 1), (1, 0), (1, 1), (1, 1)]


def test_columns_named_like_the_findings_stay(spark):
    rows = [(1, f"a {KEY}", "x", "y"), (2, None, None, "z")]
    own = spark.createDataFrame(rows, "doc_id long, text string, blob string, findings string")
    masked = S.mask_secrets(own, Phases(spark, "test_ledger").folder)
    assert masked.columns == own.columns
    assert sorted(map(tuple, masked.collect())) == [(1, "a [SECRET]", "x", "y"), (2, None, None, "z")]
