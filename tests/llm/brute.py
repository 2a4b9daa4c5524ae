"""Invented texts and plain-Python statements of what the text operators return."""

from __future__ import annotations

import random

DOC_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, rank INT, fp BIGINT, part STRING"


def sentence(rng: random.Random, words: int) -> str:
    """Words made up for the tests."""
    return " ".join("".join(rng.choice("aeioutnrsé") for _ in range(rng.randint(2, 8))) for _ in range(words))


def table(spark, texts, first: int = 0):
    """A documents table of ``texts`` with extra columns whose names operators might use themselves."""
    rows = [(first + i, t, "en", "src0", len(t or ""), 1, 2, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOC_SCHEMA)


def components(ids, links) -> dict[int, int]:
    """The least id that links reach, for each id."""
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label
