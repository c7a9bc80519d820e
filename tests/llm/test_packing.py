"""Token ids against the tokenizer itself, and packed sequences against their limits."""
import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tabprep.llm import packing as P


def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_are_those_of_the_tokenizer(texts):
    rows = [t or "" for _, t in texts] + ["a  b", " q", "x\ny z ", "<|endoftext|> a", "t\t u  ", " "]
    ids, begins = P.token_ids(pa.array(rows), os.environ["TOKENIZER_DIR"])
    for text, a, b in zip(rows, begins, begins[1:]):
        assert ids[a:b].tolist() == tokenizer().encode(text, add_special_tokens=False).ids + [P.END_ID]


def test_sequences_hold_every_piece_without_gaps(docs, no_docs, texts):
    folder = os.environ["TOKENIZER_DIR"]
    got = P.pack_documents(docs.dropDuplicates(["doc_id"]), folder).toPandas()
    for doc, text in dict(texts).items():
        own = got[got.doc_id == doc].sort_values("piece")
        ids = np.frombuffer(b"".join(own.ids), "<u4").tolist()
        assert ids == tokenizer().encode(text or "", add_special_tokens=False).ids + [P.END_ID]
        assert (own.length.iloc[1:] == P.CAPACITY).all()
    for _, rows in got.sort_values("offset").groupby("sequence_id"):
        assert rows.offset.tolist() == (rows.length.cumsum() - rows.length).tolist()
        assert rows.length.sum() <= P.CAPACITY
    assert P.pack_documents(no_docs, folder).count() == 0


def test_search_never_loses_documents_and_reaches_the_bound():
    r = np.random.default_rng(3)
    lengths = r.integers(1, 700, 2000).tolist()
    packed = P.Sequences(lengths, 1024)
    before = sum(fill * fill for fill in packed.fill)
    packed.search()
    assert sorted(i for items in packed.held for i in items) == list(range(2000))
    assert all(sum(lengths[i] for i in items) == fill <= 1024
               for items, fill in zip(packed.held, packed.fill))
    assert sum(fill * fill for fill in packed.fill) >= before
    assert sum(1 for items in packed.held if items) <= -(-sum(lengths) // 1024) + 1


def test_search_empties_a_sequence_by_exchange():
    packed = P.Sequences([6, 5, 5, 4], 10)
    packed.held, packed.fill = [[0], [1], [2], [3]], [6, 5, 5, 4]
    packed.search()
    assert sorted(fill for fill in packed.fill if fill) == [10, 10]
