import math
import random
import zlib
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from tessera.llm import compression_lm
from tests.llm.brute import sentence, table


def plain_ppm(learnt, text, order=5):
    """The same model by its definition, one context at a time."""
    seen = defaultdict(Counter)
    pad = lambda t: b"\xff" * order + t + b"\xff"
    for t in learnt:
        p = pad(t)
        for i in range(order, len(p)):
            for k in range(order + 1):
                seen[p[i - k:i]][p[i]] += 1
    out, p = 0.0, pad(text)
    for i in range(order, len(p)):
        excluded = set()
        for k in range(order, -1, -1):
            left = {s: n for s, n in seen[p[i - k:i]].items() if s not in excluded}
            if p[i] in left:
                out += math.log10(left[p[i]] / (sum(left.values()) + len(left)))
                break
            if left:
                out += math.log10(len(left) / (sum(left.values()) + len(left)))
            excluded |= set(left)
        else:
            out -= math.log10(256 - len(excluded))
    return out


def test_scores_match_the_definition(spark):
    rng = random.Random(3)
    texts = [None, "", " ", "One one\tTWO", "日本語 \U0001f600"] + [sentence(rng, rng.randint(1, 60)) for _ in range(40)]
    learn = {i: zlib.crc32(str(i).encode()) % 7 != 2 for i in range(len(texts))}
    docs = table(spark, texts).repartition(3)
    rows = {r["doc_id"]: r for r in compression_lm.score(docs, F.crc32(F.col("doc_id").cast("string")) % 7 != 2).collect()}
    raw = [(t or "").encode() for t in texts]
    taught = [t for i, t in enumerate(raw) if learn[i]]
    words = Counter(w for t in taught for w in t.lower().split())
    words["end"] = len(taught)
    total = sum(words.values())
    for i, t in enumerate(raw):
        counts = [words[w] for w in t.lower().split()] + [words["end"]]
        r = rows[i]
        assert (r["held_out"], r["n_tokens"], r["n_known"], r["train_tokens"]) == (not learn[i], len(counts), sum(c > 0 for c in counts), total)
        assert math.isclose(r["base_score"], sum(math.log10((c + 1) / (total + len(words) + 1)) for c in counts))
        assert math.isclose(r["score"], plain_ppm(taught, t), rel_tol=1e-5)


def test_without_anything_to_learn_from(spark):
    rows = compression_lm.score(table(spark, ["ab", None]), F.lit(None).cast("boolean")).collect()
    assert sorted(round(r["score"] / math.log10(256), 6) for r in rows) == [-3, -1]
    assert compression_lm.score(table(spark, ["ab"]).limit(0), F.lit(True)).count() == 0
