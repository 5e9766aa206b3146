"""Small documents made up for the tests: odd, empty, repeated and long texts."""

from __future__ import annotations

import os
import random

import pytest

WORDS = ["the", "of", "and", "river", "Stone", "été", "mill", "bread", "winter", "lamp", "ox-cart", "ß", "seven", "7"]


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(["", "", "s", "ing", str(rng.randrange(50))]) for _ in range(n)) + "."


@pytest.fixture(scope="session")
def doc_rows() -> list[tuple]:
    rng = random.Random(5)
    rows = [(i, "\n".join(sentence(rng, rng.randrange(3, 30)) for _ in range(rng.randrange(1, 8))), f"s{i % 3}")
            for i in range(0, 60)]
    base = " ".join(sentence(rng, 20) for _ in range(8))
    rows += [(100 + i, base.replace("the", "a", i), "s1") for i in range(6)]
    rows += [(200 + i, base, None) for i in range(3)]
    rows += [(300, None, "s0"), (301, "", "s1"), (302, " \t\n\x0b ", "s2"), (303, "one", None), (304, "\n\n", "s0"),
             (305, sentence(rng, 5000), "s2"), (306, "a b\x1cc <|endoftext|> 's  x\t y\r\n", "s1"),
             (307, "a <|ENDOFTEXT|>K b <|EndOfText|> c<|ENDOFTEXT|>", "s2")]
    return rows + rows[:2]


@pytest.fixture(scope="session")
def docs(spark, doc_rows):
    """With a column whose name clashes with what several operators add."""
    return spark.createDataFrame([(*r, "mine") for r in doc_rows],
                                 "doc_id long, text string, source string, n_words string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.limit(0)


@pytest.fixture(scope="session")
def tokenizer_folder() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.fail("TOKENIZER_DIR must name the folder that holds the tokenizer files")
    return folder
