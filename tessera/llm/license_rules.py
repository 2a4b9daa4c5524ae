"""License statements in prose, found by ordered signature rules.

A rule is a regular expression over a text's words, made from one of the
licenses and one of the ways to state it below or taken from a license's own
text, with a keyword that a text
must hold before the expression is tried.  Of detections that overlap, one
that lies inside another is dropped; of equal ones the earlier way of stating
stays.  Everything is row by row in DataFrame functions, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.text import text_of

#: Label, keyword, and the name as it is written, in lower-case words without punctuation.
LICENSES = [
    ("mit", "mit", "mit"),
    ("mit-0", "mit", "mit (?:0|no attribution)"),
    ("bsd-2-clause", "bsd", "(?:bsd 2 clause|2 clause bsd|simplified bsd|freebsd)"),
    ("bsd-3-clause", "bsd", "(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)"),
    ("bsd-4-clause", "bsd", "(?:bsd 4 clause|4 clause bsd|original bsd)"),
    ("0bsd", "bsd", "(?:0bsd|bsd 0 clause|zero clause bsd)"),
    ("isc", "isc", "isc"),
    ("zlib", "zlib", "zlib(?: libpng)?"),
    ("unlicense", "unlicense", "unlicense"),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("openssl", "openssl", "openssl"),
    ("postgresql", "postgresql", "postgresql"),
    ("cc0-1", "cc0", "cc0(?: 1 0)?(?: universal)?"),
    ("cc-by", "cc by|attribution", "(?:cc by|creative commons attribution)(?: [1-4] 0)?"),
    ("cc-by-sa", "cc by|attribution", "(?:cc by sa|creative commons attribution share ?alike)(?: [1-4] 0)?"),
    ("cc-by-nd", "cc by|attribution", "(?:cc by nd|creative commons attribution no ?deriv(?:ative)?s?)(?: [1-4] 0)?"),
    ("cc-by-nc", "cc by|attribution", "(?:cc by nc|creative commons attribution non ?commercial)(?: [1-4] 0)?"),
    ("cc-by-nc-sa", "cc by|attribution", "(?:cc by nc sa|creative commons attribution non ?commercial share ?alike)(?: [1-4] 0)?"),
    ("cc-by-nc-nd", "cc by|attribution", "(?:cc by nc nd|creative commons attribution non ?commercial no ?deriv(?:ative)?s?)(?: [1-4] 0)?"),
]

#: Licenses with versions: label without a version, keyword, name, name that needs no version, and label and number of each version.
FAMILIES = [
    ("apache", "apache|asl", "(?:apache(?: software)?(?: licen[cs]e)?|asl)", "(?:apache(?: software)? licen[cs]e|asl)", [("apache-1.1", "1 1"), ("apache-2", "2(?: 0)?")]),
    ("gpl", "gpl|general public", "(?:gnu )?(?:gpl|general public licen[cs]e)", "(?:gnu gpl|gpl|gnu general public licen[cs]e|general public licen[cs]e)", [("gpl-1", "1(?: 0)?"), ("gpl-2", "2(?: 0)?"), ("gpl-3", "3(?: 0)?")]),
    ("lgpl", "lgpl|lesser general|library general", "(?:gnu )?(?:lgpl|(?:lesser|library) general public licen[cs]e)", None, [("lgpl-2", "2(?: 0)?"), ("lgpl-2.1", "2 1"), ("lgpl-3", "3(?: 0)?")]),
    ("agpl", "agpl|affero", "(?:gnu )?(?:agpl|affero general public licen[cs]e)", None, [("agpl-3", "3(?: 0)?")]),
    ("mpl", "mpl|mozilla", "(?:mozilla public licen[cs]e|mpl)", None, [("mpl-1.1", "1 1"), ("mpl-2", "2(?: 0)?")]),
    ("epl", "epl|eclipse", "(?:eclipse public licen[cs]e|epl)", None, [("epl-1", "1(?: 0)?"), ("epl-2", "2(?: 0)?")]),
    ("cddl-1", "cddl|common development", "(?:common development and distribution licen[cs]e|cddl)", None, [("cddl-1", "1(?: 0)?")]),
    ("cpl-1", "common public", "common public licen[cs]e", None, [("cpl-1", "1(?: 0)?")]),
    ("eupl", "eupl|european union public", "(?:european union public licen[cs]e|eupl)", None, [("eupl-1.2", "1 2")]),
    ("artistic", "artistic", "artistic(?: licen[cs]e)?", "artistic licen[cs]e", [("artistic-1", "1(?: 0)?"), ("artistic-2", "2(?: 0)?")]),
    ("boost-1", "boost|bsl", "(?:boost software(?: licen[cs]e)?|bsl)", "(?:boost software licen[cs]e|bsl)", [("boost-1", "1(?: 0)?")]),
    ("python", "python|psf", "(?:python software foundation|psf|python)(?: licen[cs]e)?", "(?:python(?: software foundation)?|psf) licen[cs]e", [("python-2", "2(?: 0)?")]),
    ("ofl-1.1", "ofl|open font", "(?:sil )?(?:open font licen[cs]e|ofl)", None, [("ofl-1.1", "1 1")]),
    ("odbl-1", "odbl|open database", "(?:open database licen[cs]e|odbl)", None, [("odbl-1", "1(?: 0)?")]),
    ("bsd", "bsd", "bsd(?: style)? licen[cs]e", None, []),
]

#: Names that people, schools or programs have too.
SHARED_NAMES = {"mit", "isc", "zlib", "openssl", "postgresql"}

#: Ways to state a license, the surest first; how sure each is; and whether it speaks of licenses only, so that a shared name will do.
STATEMENTS = [
    ("spdx license identifier {}", 1.0, True),
    ("(?:licen[cs]ed|released|distributed|published) under(?: the)?(?: terms of)?(?: the| an?)? {}(?: licen[cs]e)?", 1.0, True),
    ("subject to(?: the)?(?: terms of)?(?: the)? {}(?: licen[cs]e)?", 0.9, False),
    ("licen[cs]e(?: is|:)? {}", 0.8, True),
    ("under(?: the)?(?: terms of)?(?: the| an?)? {}(?: licen[cs]e)?", 0.8, False),
    ("{} licen[cs]e", 0.7, True),
]

#: Statements that name no license of the list: label, keyword, expression, how sure.
OTHERS = [
    ("all-rights-reserved", "reserved", "all rights reserved", 0.6),
    ("public-domain", "public domain", "(?:released|dedicated|placed|is) (?:in|into|to) the public domain", 0.8),
    ("proprietary", "proprietary", "proprietary and confidential", 0.8),
]

#: Sentences of the licenses' own texts and of the notices they ask for: label, keyword, expression.
TEXTS = [
    ("mit", "hereby granted", "permission is hereby granted free of charge(?: to any person obtaining a copy)?"),
    ("boost-1", "hereby granted", "permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("isc", "hereby granted", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee is hereby granted"),
    ("postgresql", "hereby granted", "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted"),
    ("bsd", "redistribution", "redistribution and use in source and binary forms(?: with or without modification)?(?: are permitted)?"),
    ("bsd-3-clause", "endorse or promote", "may be used to endorse or promote products derived from this software without specific prior written permission"),
    ("bsd-4-clause", "advertising materials", "all advertising materials mentioning features or use of this software must display the following acknowledge?ment"),
    ("apache-2", "in compliance", "licen[cs]ed under the apache licen[cs]e version 2 0 the licen[cs]e you may not use this file except in compliance with the licen[cs]e"),
    ("gpl", "verbatim copies", "everyone is permitted to copy and distribute verbatim copies of this licen[cs]e document"),
    ("gpl", "copyleft", "the gnu general public licen[cs]e is a free copyleft licen[cs]e for software and other kinds of works"),
    ("zlib", "freely", "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely"),
    ("unlicense", "unencumbered", "this is free and unencumbered software released into the public domain"),
    ("wtfpl", "do what the", "do what the fuck you want to public licen[cs]e"),
    ("cc0-1", "associated a work", "the person who associated a work with this deed has dedicated the work to the public domain"),
    ("proprietary", "strictly prohibited", "unauthori[sz]ed copying of this file via any medium is strictly prohibited"),
]

#: Phrases that always count, wherever their words stand together.
PHRASES = [("mit", "under the mit license"), ("apache-2", "apache license version 2"), ("cc-by-nc", "cc by nc")]

#: A text is looked at closely if it holds one of these, in lower case.  Every rule's matches hold one, within a word, as line breaks can part words.
GATE = ["licen", "under", "subject", "cc", "reserved", "domain", "proprietary", "permi", "redistribution", "advertising", "prohibited", "gpl", "asl",
        "mpl", "epl", "cddl", "eupl", "bsl", "ofl", "odbl"]

#: ASCII characters that are no part of a word.
BETWEEN = r"\x00-/:-@\[-`{-\x7F"


def _versions(alone: bool) -> list[tuple[str, str, str]]:
    """Label, keyword and name of each version of ``FAMILIES``, the number after the name or before it; ``alone`` for names that say by themselves that they are a license's."""
    names = [(keyword, alone and full or name, versions) for _, keyword, name, full, versions in FAMILIES]
    return [(label, keyword, f"(?:{name}(?: as published by the free software foundation(?: either)?)?(?: ?v(?:ersion)?)? ?{n}|v(?:ersion)? ?{n} of the {name})")
            for keyword, name, versions in names for label, n in versions]


def rules() -> list[tuple[str, str, str, float]]:
    """Label, keywords, expression and certainty of every rule, the surest way of stating first."""
    bare = [(label, keyword, full or name) for label, keyword, name, full, _ in FAMILIES]
    full = [(label, keyword, f"{name} licen[cs]e" if label in SHARED_NAMES else name) for label, keyword, name in LICENSES]
    names = {True: LICENSES + _versions(False) + bare, False: full + _versions(True) + bare}
    named = [(label, keyword, form.format(name), sure) for form, sure, clear in STATEMENTS for label, keyword, name in names[clear]]
    return [(*text, 1.0) for text in TEXTS] + named + [(*name, 0.7) for name in _versions(True) + bare] + OTHERS


def _words(text: Column) -> Column:
    """The text's words in lower case (A-Z), with one blank before each and one at the end."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(F.translate(text, upper, upper.lower()), f"[{BETWEEN}]+", " ")), F.lit(" "))


def _detections(words: Column, label: Column, expression: Column, rank: Column, sure: Column) -> Column:
    """Where ``expression`` matches: first word, last word (negative, so that longer ones sort first), rule and label."""
    blanks = lambda x: F.length(x) - F.length(F.replace(x, F.lit(" "), F.lit("")))
    whole = F.concat(F.lit(" (?:"), expression, F.lit(")(?= )"))
    found, gaps = F.regexp_extract_all(words, whole, F.lit(0)), F.split(words, whole, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<first:int,last:int,rank:int,label:string,sure:double>>").alias("out"))
    step = lambda s, x: F.struct(
        (s["at"] + blanks(x["gap"]) + blanks(x["match"])).alias("at"),
        F.when(x["match"].isNull(), s["out"]).otherwise(F.array_append(s["out"], F.struct(
            (s["at"] + blanks(x["gap"])).alias("first"), (1 - s["at"] - blanks(x["gap"]) - blanks(x["match"])).alias("last"),
            rank.alias("rank"), label.alias("label"), sure.alias("sure")))).alias("out"))
    return F.aggregate(F.arrays_zip(gaps.alias("gap"), found.alias("match")), start, step, lambda s: s["out"])


def _outermost(found: Column) -> Column:
    """Labels and greatest certainty of the detections that lie in no earlier or longer one."""
    start = F.struct(F.lit(-1).alias("end"), F.array().cast("array<string>").alias("labels"), F.lit(0.0).alias("sure"))
    step = lambda s, d: F.when(-d["last"] <= s["end"], s).otherwise(F.struct(
        (-d["last"]).alias("end"), F.array_union(s["labels"], F.array(d["label"])).alias("labels"),
        F.greatest(s["sure"], d["sure"]).alias("sure")))
    return F.aggregate(F.array_sort(found), start, step)


def detect(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licenses stated in each text, a row for each row of ``docs``.

    ``n_words``; ``n_base``, ``first_word`` and ``last_word``: how often
    ``PHRASES`` stand in the text and where the first and the last of them
    starts, in words from 0 (null if none does); ``base_labels`` and
    ``labels``: labels of these phrases alone, and of all detections; and
    ``score``, how sure the surest is (0 without any).  Words are runs of
    letters and digits, A-Z in lower case; all characters beyond ASCII count
    as letters.  A null text counts as empty.
    """
    by_keyword: dict[str, list[Column]] = {}
    for rank, (label, keyword, expression, sure) in enumerate(rules()):
        by_keyword.setdefault(keyword, []).append(F.struct(F.lit(label).alias("label"), F.lit(expression).alias("expression"), F.lit(rank).alias("rank"), F.lit(sure).alias("sure")))
    table = F.array(*(F.struct(F.array(*map(F.lit, keyword.split("|"))).alias("keywords"), F.array(*some).alias("rules")) for keyword, some in by_keyword.items()))
    text, words = F.col("text"), F.col("words")
    low = F.lower(text)
    gate = F.lit(False)
    for part in GATE:
        gate = gate | F.contains(low, F.lit(part))
    base = F.flatten(F.array(*(_detections(words, F.lit(label), F.lit(phrase), F.lit(-1), F.lit(1.0)) for label, phrase in PHRASES)))
    tried = F.flatten(F.transform(F.filter(table, lambda r: F.exists(r["keywords"], lambda k: F.contains(words, k))), lambda r: r["rules"]))
    found = F.flatten(F.transform(tried, lambda r: _detections(words, r["label"], r["expression"], r["rank"], r["sure"])))
    rows = (docs.select(F.col(id_col).alias("doc_id"), text_of(text_col).alias("text"))
            .select("doc_id", F.regexp_count("text", F.lit(f"[^{BETWEEN}]+")).cast("long").alias("n_words"), F.when(gate, _words(text)).alias("words"))
            .select("doc_id", "n_words", F.when(words.isNotNull(), F.struct(base.alias("base"), _outermost(found).alias("all"))).alias("got")))
    starts, labels = F.col("got.base.first"), F.array_distinct("got.base.label")
    none = F.array().cast("array<string>")
    joined = lambda x: F.array_join(F.array_sort(F.coalesce(x, none)), ",")
    return rows.select(
        "doc_id", "n_words", F.coalesce(F.size(starts), F.lit(0)).cast("long").alias("n_base"),
        F.array_min(starts).cast("long").alias("first_word"), F.array_max(starts).cast("long").alias("last_word"),
        joined(labels).alias("base_labels"), joined(F.array_union(labels, F.col("got.all.labels"))).alias("labels"),
        F.when(F.size(starts) > 0, 1.0).otherwise(F.coalesce("got.all.sure", F.lit(0.0))).alias("score"))
