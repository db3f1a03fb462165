"""Rows for the text operators: ordinary, odd and repeated ones."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, kept string, key long"


def prose(seed: int, words: int) -> str:
    """Made-up words, so that two seeds share next to no shingle."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("ab de ik lo nu ra st ven".split())
                            for _ in range(3)) for _ in range(words))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Nulls in every column, empty, blank and long texts, repeats, and columns named
    like the operators' own."""
    rows = [
        (1, None, "en", "a", "x", 1), (2, "", None, "a", None, None), (3, " \n\t ", "en", None, "x", 3),
        (4, "Straße, café! 中文 <|endoftext|> x", None, None, "x", 4), (5, "1234 !!", "de", "b", "x", 5),
        (6, prose(6, 120_000), "en", "a", "x", 6), (7, prose(7, 80), "en", "a", "x", 7),
        (8, prose(7, 80), "en", "a", "x", 7), (9, "one two", "en", "b", "x", 9),
        (None, prose(10, 60), "en", "b", "x", 0), (7, prose(7, 80), "en", "a", "x", 7),
    ]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
