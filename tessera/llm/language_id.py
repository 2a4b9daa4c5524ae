"""Language identification by Bayesian fusion of evidence.

Four things speak for a language: the likelihood of the text under byte
trigram models, the language that the markup declares, the address suffix,
and how often the host's other pages have it.  A host with few pages leans on
its domain, and a domain on all pages.  How far declarations and suffixes can
be trusted is counted from the pages themselves, by the language their text
alone suggests.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.text import text_of
from tessera.sources.snapshot import materialize

#: Trigrams are hashed to this many features, which bounds the model whatever the corpus holds.
FEATURES = 1 << 16
#: Pages that a host's domain, or a domain's fellow domains, count for; likewise for declarations and suffixes.
PRIOR_PAGES = 5.0
#: Part of each language's model that is spread evenly over all features, so that an unseen trigram costs the same whatever the corpus holds.
UNSEEN = 0.1
#: Neighbouring trigrams share their letters, so each speaks for a third of one.
WEIGHT = 1 / 3


def features(text: str) -> np.ndarray:
    """Hashed byte trigrams of the text, A-Z in lower case."""
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass").lower(), np.uint8).astype(np.uint32)
    if len(raw) < 3:
        return np.zeros(0, np.uint32)
    return ((raw[:-2] | raw[1:-1] << 8 | raw[2:] << 16) * np.uint32(2654435761)) >> np.uint32(16)


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray  # log-likelihood of each feature, a column for each language


def train(docs: DataFrame, text_col: str = "text", label_col: str = "lang") -> LanguageModel:
    """Trigram models from all labelled texts; rows without a label are left out.

    Each task counts its own texts, so what is summed up is a table of at
    most ``FEATURES`` rows for each language and task.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, label in zip(*(c.to_pylist() for c in batch.columns)):
                table = tables.setdefault(label, np.zeros(FEATURES, np.int64))
                keys = features(text)
                if len(keys) < 20_000:
                    np.add.at(table, keys, 1)
                else:
                    table += np.bincount(keys, minlength=FEATURES)
        for label, table in tables.items():
            at = np.flatnonzero(table)
            yield pa.RecordBatch.from_pydict({"label": pa.array([label] * len(at), pa.string()), "feature": pa.array(at.astype(np.int32)), "n": pa.array(table[at])})

    rows = docs.where(F.col(label_col).isNotNull()).select(text_of(text_col), F.col(label_col).cast("string"))
    counts = (rows.mapInArrow(counted, "label STRING, feature INT, n BIGINT").groupBy("label", "feature").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["label"].unique())
    table = np.zeros((FEATURES, len(languages)))
    table[counts["feature"], np.searchsorted(languages, counts["label"])] = counts["n"]
    return LanguageModel(languages, np.log((1 - UNSEEN) * table / np.maximum(table.sum(0), 1) + UNSEEN / FEATURES))


def identify(rows: DataFrame, model: LanguageModel, row_id: Column, text: Column, host: Column, declared: Column) -> DataFrame:
    """``id``, ``language``, ``probability`` and ``text_language`` for every row.

    ``language`` is null where the text is likelier to be random bytes than
    any of the model's languages.  Null or empty texts, hosts and
    declarations are no evidence; a row with none gets the commonest
    language.  Ties go to the alphabetically first.  Repeated rows are all
    returned, and an empty table gives no rows.
    """
    langs = model.languages
    if not langs:
        return rows.select(row_id.alias("id"), F.lit(None).cast("string").alias("language"), F.lit(None).cast("double").alias("probability"), F.lit(None).cast("string").alias("text_language"))
    shared = rows.sparkSession.sparkContext.broadcast(model.weights)  # FEATURES rows

    @F.pandas_udf("array<double>")
    def likelihoods(texts: pd.Series) -> pd.Series:
        weights = shared.value
        return texts.map(lambda t: _likelihood(weights, features(t)))

    name = F.lower(F.nullif(F.trim(host), F.lit("")))
    scored = materialize(rows.select(
        row_id.alias("id"), name.alias("host"), F.substring_index(name, ".", -2).alias("domain"), F.substring_index(name, ".", -1).alias("suffix"),
        F.lower(F.substring_index(F.nullif(F.trim(declared), F.lit("")), "-", 1)).alias("declared"), likelihoods(F.coalesce(text, F.lit(""))).alias("seen"))
        .withColumn("best", F.array_position(F.slice("seen", 1, len(langs)), F.array_max(F.slice("seen", 1, len(langs)))).cast("int"))
        .withColumn("silent", F.forall("seen", lambda x: x == 0)), "language-evidence")
    votes = F.array(*(F.count_if((F.col("best") == i + 1) & ~F.col("silent")) for i in range(len(langs))))

    total = scored.agg(votes).first()[0]
    everywhere = F.array(*(F.lit((n + 1) / (sum(total) + len(langs))) for n in total))
    own = lambda i: F.when((F.col("best") == i + 1) & ~F.col("silent"), 1).otherwise(0)  # a page does not vouch for itself

    def share(level: str, above: Column) -> Column:
        """Languages of the other pages at ``level``, filled up with ``PRIOR_PAGES`` like those above."""
        counts = F.transform(level, lambda n, i: n - own(i))
        size = F.aggregate(counts, F.lit(0).cast("long"), lambda a, b: a + b)
        return F.coalesce(F.zip_with(counts, above, lambda n, p: (n + PRIOR_PAGES * p) / (size + PRIOR_PAGES)), above)

    def trust(level: str, whole: list[int]) -> Column:
        """Log-likelihood of the row's declaration or suffix in each language."""
        n_all = float(sum(whole) + 1)
        size = F.aggregate(level, F.lit(0).cast("long"), lambda a, b: a + b)
        rows_of = F.array(*(F.lit(float(n)) for n in whole))
        counts = F.transform(level, lambda n, i: n - own(i))
        return F.coalesce(F.zip_with(counts, rows_of, lambda n, m: F.log((F.greatest(n, F.lit(0)) + PRIOR_PAGES * (size + 1) / n_all) / (m + PRIOR_PAGES))),
                          F.array(*(F.lit(0.0) for _ in langs)))

    joined = scored
    for level in ("host", "domain", "suffix", "declared"):
        counted = materialize(scored.where(F.col(level).isNotNull()).groupBy(level).agg(votes.alias(f"{level}_votes")), "language-votes")
        joined = joined.join(counted, level, "left")
    prior = share("host_votes", share("domain_votes", everywhere))
    add = lambda a, b: F.zip_with(a, b, lambda x, y: x + y)
    fused = add(add(F.slice("seen", 1, len(langs)), F.transform(prior, lambda p: F.log(p))), add(trust("declared_votes", total), trust("suffix_votes", total)))
    top = F.array_max("fused")
    names = F.array(*(F.lit(x) for x in langs))
    known = F.array_max(F.slice("seen", 1, len(langs))) >= F.element_at("seen", -1)
    return joined.withColumn("fused", fused).select(
        "id", F.when(known, F.element_at(names, F.array_position("fused", top).cast("int"))).alias("language"),
        F.when(known, 1 / F.aggregate("fused", F.lit(0.0), lambda a, x: a + F.exp(x - top))).alias("probability"),
        F.when(known & ~F.col("silent"), F.element_at(names, F.col("best"))).alias("text_language"))


def _likelihood(weights: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Log-likelihood in each language and, last, of random bytes."""
    out = np.zeros(weights.shape[1] + 1)
    for at in range(0, len(keys), 1 << 16):
        out[:-1] += weights[keys[at:at + (1 << 16)]].sum(0)
    out[-1] = -len(keys) * np.log(FEATURES)
    return out * WEIGHT


def in_known_language(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source", label_col: str = "lang") -> DataFrame:
    """``docs`` without those whose text is in none of the languages that the table's labels name; all columns stay.

    Each row is judged by its own text, whether its id is null or another's as
    well.  Where no row has a label all stay.
    """
    model = train(docs, text_col, label_col)
    if not model.languages:
        return docs
    found = identify(docs, model, F.struct("*"), F.col(text_col), F.col(host_col), F.col(label_col))
    return found.where("language IS NOT NULL").select("id.*")
