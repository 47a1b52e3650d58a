"""A small made-up corpus with odd rows: nulls, empty and repeated texts, repeated rows, and columns with names that operators use."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, size int, key string, text_hash string, score double"


def made_up_rows() -> list[tuple]:
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghilmnoprstuv", k=rng.randint(2, 8))) for _ in range(900)]
    prose = lambda n: " ".join(rng.choices(words, k=n)).replace(" a", ".\nA")
    texts: list[str | None] = [prose(rng.randint(1, 160)) for _ in range(30)]
    shared = prose(90)
    texts += [prose(20) + " " + shared + " " + prose(20) for _ in range(4)]
    base = prose(120)
    for k in range(8):
        copy = base.split(" ")
        for _ in range(k):
            copy[rng.randrange(len(copy))] = "CHANGED"
        texts.append(" ".join(copy))
    texts += [texts[0], texts[0].upper(), None, None, "", " \t\n", "word", "word", "ab " * 700, "é漢😀 x", prose(4000)]
    texts += [
        # Made-up personal data.
        "mail a.b@c.example.org_x@y.zz or call +49 (30) 1234-5678, then 300.1.1.1 and 10.0.0.1.5",
        "card 4111 1111 1111 1111 and 4111 1111 1111 1112, a@b@c.de",
        *(f'x ticket: user{n}@mail.example y' for n in range(4)), "z ticket: QX-99812-7 ok",
    ]
    sources = ["web", "web", "books", None, "news"]
    rows = [(i, t, "en", sources[i % 5], len(t) if t is not None else None) for i, t in enumerate(texts)]
    rows += [rows[3], rows[3], (3, "another text with a repeated id", None, "web", None), (None, texts[1], None, None, None), (None, None, None, None, None)]
    return [(*r, "clash", 1, "clash", "clash", 0.5) for r in rows]


@pytest.fixture(scope="session")
def rows():
    return made_up_rows()


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
