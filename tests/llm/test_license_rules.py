import random
import re
from re import _parser

from tessera.llm import license_rules
from tests.llm.brute import table

TEXTS = {
    None: "", "": "", "no licence here": "",
    "Released under the MIT License. And: under, the MIT-license!": "mit",
    "Licensed under the Apache License, Version 2.0": "apache-2",
    "Under CC BY-NC 4.0, and under the CC BY-NC-SA license": "cc-by-nc,cc-by-nc-sa",
    "distributed under the terms of the GNU General Public License v3": "gpl-3",
    "SPDX-License-Identifier: BSD-3-Clause": "bsd-3-clause",
    "under themit license": "", "all rights reserved": "all-rights-reserved", "\u00fcunder the mit license\u00fc": "mit",
}


def test_phrases_and_labels(spark):
    texts = list(TEXTS)
    rows = {r["doc_id"]: r for r in license_rules.detect(table(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        starts, labels = [], set()
        for label, phrase in license_rules.PHRASES:
            p = phrase.split()
            at = [j for j in range(len(words)) if words[j:j + len(p)] == p]
            starts += at
            labels |= {label} if at else set()
        r = rows[i]
        assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) == (
            len(words), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels))), text
        if "\u00fc" not in (text or ""):
            assert set(r["labels"].split(",")) >= set(TEXTS[text].split(",")), text
        assert labels <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1


def test_hundreds_of_rules_and_empty_table(spark):
    assert len(license_rules.rules()) > 200
    assert license_rules.detect(table(spark, ["x"]).limit(0)).count() == 0


SENTENCES = {
    "This tool is licensed under GPLv3.": "gpl-3",
    "It was released under the GNU General Public License.": "gpl",
    "See version 3 of the GNU General Public License for details.": "gpl-3",
    "You can redistribute it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 2 of the License": "gpl-2",
    "The library has a BSD license.": "bsd",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    "This work is in the public\ndomain.": "public-domain",
    "The code is subject\nto the GPL version 2": "gpl-2",
    "Licensed under ASL 2.0": "apache-2",
    "Licensed under the LGPLv2.1": "lgpl-2.1",
    "This work is licensed under a Creative Commons Attribution 4.0 International License": "cc-by",
    "The server runs under Apache and Python.": "",
    "The research was done under MIT professor Smith.": "",
    "The module is available under Python 2.": "",
    "It runs under Apache 2 and is subject to OpenSSL updates.": "",
    "The module is available under the Python license 2.": "python-2",
    "It was released under MIT.": "mit",
    "Use is subject to the MIT license.": "mit",
}


def test_sentences_as_they_are_written(spark):
    got = {r["doc_id"]: r["labels"] for r in license_rules.detect(table(spark, list(SENTENCES))).collect()}
    assert {text: got[i] for i, text in enumerate(SENTENCES)} == SENTENCES


def example(rng, parts):
    """A text that a parsed expression matches."""
    out = ""
    for kind, value in parts:
        match str(kind):
            case "LITERAL":
                out += chr(value)
            case "IN":
                out += chr(value[0][1] if str(value[0][0]) == "LITERAL" else value[0][1][0])
            case "BRANCH":
                out += example(rng, rng.choice(value[1]))
            case "SUBPATTERN":
                out += example(rng, value[3])
            case "MAX_REPEAT":
                out += "".join(example(rng, value[2]) for _ in range(rng.randint(value[0], value[1])))
    return out


def test_what_a_rule_matches_passes_both_filters():
    rng = random.Random(1)
    assert not any(" " in part for part in license_rules.GATE)
    for label, keyword, expression, _ in license_rules.rules():
        for _ in range(30):
            text = example(rng, _parser.parse(expression))
            assert re.fullmatch(expression, text)
            assert any(k in text for k in keyword.split("|")) and any(part in text for part in license_rules.GATE), (label, text)
