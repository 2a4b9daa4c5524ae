import random
from collections import Counter

import pytest

from tessera.llm import repeated_spans
from tessera.llm.suffix_array import suffix_array
from tests.llm.brute import sentence, table


def test_suffix_array_sorts_all_suffixes():
    rng = random.Random(1)
    for _ in range(3000):
        symbols = [rng.randint(0, rng.choice([1, 2, 9])) for _ in range(rng.randint(0, 30))]
        assert suffix_array(symbols) == sorted(range(len(symbols)), key=lambda i: symbols[i:])


def plain(texts, length):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i:i + length] for r in raw for i in range(len(r) - length + 1))
    out = {}
    for n, r in enumerate(raw):
        gone = [False] * (len(r) + 1)
        for i in range(len(r) - length + 1):
            if seen[r[i:i + length]] > 1:
                gone[i:i + length] = [True] * length
        runs = sum(a and not b for a, b in zip(gone, gone[1:]))
        out[n] = (len(r), sum(gone), runs, bytes(b for b, g in zip(r, gone) if not g))
    return out


@pytest.mark.parametrize("meeting", [4096, 2])
def test_removed_bytes_match_counting_all_strings(spark, meeting):
    rng = random.Random(6)
    shared = [sentence(rng, 20) for _ in range(4)]
    texts = [None, "", "short", "ab" * 150, "ab" * 150 + "c", "x" * 90, sentence(rng, 30).replace(" ", "")]
    for _ in range(40):
        s = rng.choice(shared)
        a, b = sorted(rng.sample(range(len(s)), 2))
        texts.append(sentence(rng, rng.randint(0, 12)) + rng.choice(["", " ", "q"]) + s[a:b] + rng.choice(["", "\n", "ü"]) + sentence(rng, rng.randint(0, 12)))
    texts += [texts[10], texts[6][5:], texts[11] + "!"]
    rows = repeated_spans.without_repeats(table(spark, texts).repartition(3), length=40, anchor_bytes=8, meeting=meeting).collect()
    got = {r["doc_id"]: (r["n_bytes"], sum(b - a for a, b in r["removed"]), len(r["removed"]), bytes(r["kept"])) for r in rows}
    assert got == plain(texts, 40)


def test_repeated_rows_repeat_each_other(spark):
    docs = table(spark, ["y" + "z" * 60])
    rows = repeated_spans.without_repeats(docs.unionByName(docs), length=61, anchor_bytes=8).collect()
    assert [bytes(r["kept"]) for r in rows] == [b"", b""]
    assert repeated_spans.without_repeats(docs.limit(0)).count() == 0
