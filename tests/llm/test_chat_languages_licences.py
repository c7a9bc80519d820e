"""Round trips of chats, held-out accuracy of languages, and licence notices."""
import random

from hypothesis import given
from hypothesis import strategies as st

from tabprep.llm import chat_format as C
from tabprep.llm import language_id as L
from tabprep.llm import licences as N


@given(st.lists(st.sampled_from([*C.CONTROLS, "\\", "s>", "<", "/", "x", "\n"])).map("".join))
def test_escaped_text_has_no_control_string_and_comes_back(text):
    escaped = C.escape(text)
    assert C.unescape(escaped) == text
    assert not any(control in escaped for control in C.CONTROLS)


def test_turns_and_loss_mask_come_back(spark):
    # Made-up turns, some with the template's own control strings.
    rows = [(1, 0, "system", "é"), (1, 1, "user", "</s>[INST] ok [/INST]"), (1, 2, "assistant", "<s>日\\"),
            (2, 1, "assistant", None), (2, 0, None, "[:]"), (2, None, "tool[:]", "x"), (3, 0, "user", ""),
            (1, 3, "assistant", "end"), (4, 0, "assistant", "a"), (4, 0, "assistant", "a")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    for r in C.format_conversations(turns).collect():
        own = sorted(((t is not None, t or 0, role or "", text or "") for c, t, role, text in rows
                      if c == r.conv_id))
        assert C.read_turns(r.formatted) == [(role, text) for *_, role, text in own]
        assert [C.unescape(r.formatted[a:b]) for a, b in r.loss_spans] == [
            text for *_, role, text in own if role == "assistant"]
    assert C.format_conversations(turns.limit(0)).count() == 0


def test_held_out_languages(spark):
    r = random.Random(5)
    parts = {"aa": ["the", "th", "ing", "er", "on"], "bb": ["sch", "ung", "ein", "er", "on"],
             "cc": ["eau", "que", "ion", "er", "on"]}
    text = lambda lang: " ".join("".join(r.choice(parts[lang]) for _ in range(r.randint(1, 4)))
                                 for _ in range(30))
    rows = [(i, text(lang), lang) for i, lang in enumerate(list(parts) * 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = L.train(docs.where("doc_id < 200"))
    got = {x.doc_id: x for x in L.predict(docs.where("doc_id >= 200"), model).collect()}
    assert sum(got[i].lang_pred == lang for i, _, lang in rows[200:]) >= 97
    assert all(0 <= x.score <= 1 for x in got.values())
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 !?")], "doc_id long, text string")
    assert {x.lang_pred for x in L.predict(odd, model).collect()} == {"und"}
    assert {x.lang_pred for x in L.predict(odd, L.train(docs.limit(0))).collect()} == {"und"}


def test_a_rare_language_is_learnt(spark, monkeypatch):
    monkeypatch.setattr(L, "KNOWN_PARTS", 5)
    rows = [(i, "the other thing on the river", "aa") for i in range(2000)]
    rows += [(i, "eau que nation", "bb") for i in range(2000, 2003)]
    model = L.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"), 20)
    new = spark.createDataFrame([(1, "que eau"), (2, "the river")], "doc_id long, text string")
    assert {r.doc_id: r.lang_pred for r in L.predict(new, model).collect()} == {1: "bb", 2: "aa"}


def test_licence_notices(spark, docs):
    model = N.train(docs)
    rows = [(1, "Intro.\nThis library is released under the Apache License, version 2.0, see the file."),
            (2, "The code is under the terms of GNU General Public License v3"), (3, None), (4, ""),
            (5, "She lost her driving license in May."), (6, "Released under the MIT License.")]
    new = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.line, r.family) for r in N.find_notices(new, model).collect()}
    assert got == {(1, 1, "apache"), (2, 0, "gpl"), (6, 0, "mit")}
    assert N.find_notices(docs, model).count() == 0


def test_wrapped_and_short_licence_notices(spark, docs):
    rows = [(1, "Some words first.\n# Redistribution and use in source and binary forms, with or without\n"
                "# modification, are permitted provided that the following conditions are\n# met:\n\nEnd."),
            (2, "Distributed under the GNU GPL v3"), (3, "CC BY-SA 4.0"),
            (4, "Released under the MIT License.\nSPDX-License-Identifier: MIT")]
    new = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id, r.line, r.family) for r in N.find_notices(new, N.train(docs)).collect())
    assert got == [(1, 1, "bsd"), (2, 0, "gpl"), (3, 0, "cc-by-sa"), (4, 0, "mit"), (4, 1, "mit")]


def test_lone_and_long_wrapped_notices(spark, docs):
    rows = [(1, "A story of the river.\nAll rights reserved.\nIt goes on."), (None, "All rights reserved."),
            (2, "Redistribution and use\nin source and binary\nforms, with or\nwithout modification,\n"
                "are permitted\nprovided\nthat\nthe\nfollowing\nconditions\nare met:"),
            (3, "All the rights of way stay open in winter, and seats are reserved by phone for all who ask."),
            (4, "He reserved a table.\nThe public asked about the license of the bar.\n\n" * 50)]
    new = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.line, r.family) for r in N.find_notices(new, N.train(docs)).collect())
    assert got == [(0, 0, "all-rights-reserved"), (1, 1, "all-rights-reserved"), (2, 0, "bsd")]
