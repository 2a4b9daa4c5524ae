"""The integer-field and line rules, checked against a plain-Python statement of them."""

from __future__ import annotations

import random

from tessera.sources import pixels as px
from tessera.sources.adjacency import parse_adjacency

BLANKS = " \t\r"
INT64 = (-(2 ** 63), 2 ** 63 - 1)


def py_integer(field: str | None) -> int | None:
    if field is None:
        return None
    t = field.strip(BLANKS)
    body = t[1:] if t[:1] in "+-" else t
    if not body or not all("0" <= c <= "9" for c in body):
        return None
    v = int(t)
    return v if INT64[0] <= v <= INT64[1] else None


def py_pixel(line: str | None) -> tuple[bool, tuple]:
    if line is None:
        return False, (None, None, None)
    parts = line.split(",")
    fields = tuple(py_integer(parts[k]) if k < len(parts) else None for k in range(3))
    return all(f is not None for f in fields), fields


def py_adjacency(line: str | None) -> list[int] | None:
    if line is None:
        return None
    parts = line.split(",")
    while parts and parts[-1] == "":
        parts.pop()
    nums = [py_integer(p) for p in parts]
    if not nums or any(n is None for n in nums):
        return None
    return nums


def random_field(rng: random.Random) -> str:
    kind = rng.random()
    if kind < 0.5:
        return rng.choice(["", " ", "\t"]) + rng.choice(["", "+", "-"]) + str(rng.randint(0, 300)) + \
            rng.choice(["", " ", "\r", "\n"])
    if kind < 0.6:
        return rng.choice(["9223372036854775807", "-9223372036854775808", "9223372036854775808",
                           "0000000000000000000000042", "99999999999999999999"])
    alphabet = "0123456789+- \t\r.xN١１"
    return "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 5)))


def random_lines(seed: int, n: int, max_fields: int) -> list[str | None]:
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        if rng.random() < 0.03:
            out.append(None)
            continue
        fields = [random_field(rng) for _ in range(rng.randint(0, max_fields))]
        out.append(",".join(fields) + rng.choice(["", "", ",", ",,"]))
    return out


def test_pixel_lines_follow_the_rule(spark):
    lines = random_lines(7, 3000, 5)
    df = spark.createDataFrame([(str(i), i, ln) for i, ln in enumerate(lines)],
                               "file_name STRING, line_no BIGINT, line STRING")
    lenient = {r["line_no"]: (r["red"], r["green"], r["blue"]) for r in px.scan_pixels_lenient(df).collect()}
    bad = {r["line_no"] for r in px.pixel_quarantine(df.selectExpr("*", "current_timestamp() AS loaded_at"))
           .collect()}
    for i, ln in enumerate(lines):
        valid, fields = py_pixel(ln)
        assert lenient[i] == fields, repr(ln)
        assert (i not in bad) == valid, repr(ln)


def test_adjacency_lines_follow_the_rule(spark):
    lines = random_lines(11, 3000, 6)
    df = spark.createDataFrame([(str(i), i, ln) for i, ln in enumerate(lines)],
                               "file_name STRING, line_no BIGINT, line STRING")
    got = {r["line_no"]: (list(r["nums"]) if r["valid"] else None)
           for r in parse_adjacency(df).collect()}
    for i, ln in enumerate(lines):
        assert got[i] == py_adjacency(ln), repr(ln)
