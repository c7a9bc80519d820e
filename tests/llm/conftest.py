"""Small made-up texts, odd ones among them."""
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, window string"


def prose(seed: int, n: int) -> str:
    """Invented sentences, the same for the same seed."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice(["ba", "to", "ri", "mé", "su", "ka"]) for _ in range(r.randint(1, 4)))
    out = []
    while len(out) < n:
        sentence = [word() for _ in range(r.randint(3, 12))]
        out += [sentence[0].capitalize(), *sentence[1:-1], sentence[-1] + "."]
    return " ".join(out[:n])


@pytest.fixture(scope="session")
def texts() -> list[tuple[int, str | None]]:
    base, passage = prose(1, 300), prose(2, 70)
    near = base.split()
    near[150] = "changed"
    return [
        (1, base), (2, base), (3, " ".join(near)), (4, None), (5, ""), (6, " \n\t "), (7, "one"),
        (8, prose(3, 80) + " " + passage + " " + prose(4, 80)),
        (9, prose(5, 60) + "\n" + passage + "\n" + prose(6, 90)),
        (10, prose(7, 20_000)), (11, "of the " * 200), (12, "a | b # c & " * 40),
        (13, prose(8, 120)), (13, prose(8, 120)), (14, "ÉCOLE 日本語   x\x0by"), (15, "same\n" * 60),
    ]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts as a table with clashing names for further columns."""
    rows = [(k, t, "xx", "s", None, "clash") for k, t in texts]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
