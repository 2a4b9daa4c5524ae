"""Column expressions that turn raw comma-separated text into typed values.

Every function here builds a Catalyst expression; nothing runs in Python.
The rules are shared by all readers so that a line is judged the same way
by the histogram jobs, the quarantine reports and the graph parsers.

Integer fields
    A field is an integer when, after trimming ASCII blanks (space, tab,
    carriage return), it is an optional sign followed by ASCII digits and
    its value fits in a signed 64-bit integer.  Decimals, hex, full-width
    digits, empty fields and the text ``null`` are not integers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters trimmed from both ends of a field before it is read as a number.
FIELD_BLANKS = " \t\r"

# A signed run of ASCII digits.  ``\z`` anchors at the true end of the text:
# ``$`` would also match in front of a final line break.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"


def utc_day(ts: str) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(86_400_000_000)).cast("int"))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_blanks(field: Column | str) -> Column:
    """Trim spaces, tabs and carriage returns from both ends of ``field``."""
    return F.trim(_col(field), F.lit(FIELD_BLANKS))


def parse_integer(field: Column | str) -> Column:
    """Read a text field as BIGINT, or NULL when it is not an integer.

    The pattern check rejects what Spark's own cast would accept (decimal
    points are truncated by a cast, inner line breaks are trimmed); the
    ``try_cast`` then turns values outside the 64-bit range into NULL.
    """
    t = trim_blanks(field)
    return F.when(F.regexp_like(t, F.lit(INTEGER_PATTERN)), t.try_cast("bigint"))


def leading_fields(line: Column | str, n: int) -> list[Column]:
    """The first ``n`` comma-separated fields of ``line`` as text (NULL if absent).

    The split is limited to ``n + 1`` parts, so a line with thousands of
    fields costs no more than one with ``n``.
    """
    parts = F.split(_col(line), ",", n + 1)
    return [F.get(parts, k) for k in range(n)]


def lenient_integers(line: Column | str, n: int) -> list[Column]:
    """Fields 1..n of ``line`` as BIGINT; a bad, missing or NULL field gives NULL."""
    return [parse_integer(f) for f in leading_fields(line, n)]


def pixel_channels(line: Column | str = "line") -> dict[str, Column]:
    """Lenient red, green and blue of a pixel line, keyed by channel name."""
    red, green, blue = lenient_integers(line, 3)
    return {"red": red, "green": green, "blue": blue}


# Fast check of a whole pixel line: three signed integers of at most 18
# digits (always inside the 64-bit range), blanks around each, and anything
# after a third comma.  One bounded pattern per line, no nested repetition.
_BLANK = r"[ \t\r]*"
_SHORT_INT = r"[+-]?[0-9]{1,18}"
_FIELD = _BLANK + _SHORT_INT + _BLANK
FAST_PIXEL_PATTERN = rf"^{_FIELD},{_FIELD},{_FIELD}(?:,[\s\S]*)?\z"


def is_valid_pixel(line: Column | str = "line") -> Column:
    """True when the line is not NULL and its first three fields are integers.

    Extra fields are ignored and out-of-range intensities are kept.  Almost
    every line is decided by one bounded pattern; only lines it rejects
    (malformed ones, or fields with 19 or more digits) are checked field by
    field, including the 64-bit range.  The result is never NULL.
    """
    ln = _col(line)
    exact = ln.isNotNull()
    for f in lenient_integers(ln, 3):
        exact = exact & f.isNotNull()
    fast = F.regexp_like(ln, F.lit(FAST_PIXEL_PATTERN))
    return F.coalesce(fast, F.lit(False)) | F.coalesce(exact, F.lit(False))


def valid_pixel_values(line: Column | str = "line") -> list[Column]:
    """Fields 1..3 as BIGINT for a line already known to be valid.

    On a valid line each field is a trimmed signed integer in range, so a
    plain cast reads it; no pattern check is repeated.
    """
    return [trim_blanks(f).try_cast("bigint") for f in leading_fields(line, 3)]


def strip_trailing_empty_fields(line: Column | str) -> Column:
    """Drop trailing empty fields, as Java's ``String.split`` does."""
    return F.regexp_replace(_col(line), r",+\z", "")


# Characters an adjacency line may hold once its fields are valid integers.
NUMBER_LIST_CHARS = "0123456789+-," + FIELD_BLANKS


def split_numbers(line: Column | str = "line") -> Column:
    """All comma-separated fields of ``line`` as ARRAY<BIGINT>.

    Trailing empty fields are dropped first.  An element is NULL where the
    field is not a 64-bit integer.  The array cast is code-generated; it
    trims any control characters, which :func:`numbers_are_valid` rules
    out by allowing only digits, signs, commas and blanks in the line.
    """
    return F.split(strip_trailing_empty_fields(line), ",").try_cast("array<bigint>")


def numbers_are_valid(line: Column | str, nums: Column | str) -> Column:
    """True when ``line`` is not NULL, holds only digits, signs, commas and
    blanks, and every parsed number is present."""
    ln = _col(line)
    only_number_chars = F.translate(ln, NUMBER_LIST_CHARS, "") == F.lit("")
    ok = (ln.isNotNull() & only_number_chars & _col(nums).isNotNull()
          & F.forall(_col(nums), lambda x: x.isNotNull()))
    return F.coalesce(ok, F.lit(False))


def head_tail(nums: Column | str) -> tuple[Column, Column, Column]:
    """Split a number array into (head, tail length, tail)."""
    arr = _col(nums)
    tail = F.slice(arr, 2, F.greatest(F.size(arr) - 1, F.lit(0)))
    return F.get(arr, 0), (F.size(arr) - 1).cast("int"), tail
