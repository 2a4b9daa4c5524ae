"""Scalar expressions: channel offset codes, row rendering and small math.

The offset code packs a channel number and an intensity into one integer
(``value + 10000 * channel``).  Decoding divides by 10000 but takes the
remainder modulo 1000, so it only inverts the code for values 0-999; the
lossy cases are part of the defined behaviour and are kept on purpose.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Offset code constants: channel k is stored as value + CHANNEL_OFFSET * k,
# and decoding keeps the remainder modulo INTENSITY_MODULUS.
CHANNEL_OFFSET = 10000
INTENSITY_MODULUS = 1000

# Channel numbers of the three colour columns.
CHANNELS = {"red": 1, "green": 2, "blue": 3}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def offset_encode(value: Column | str, channel: int) -> Column:
    """``value + 10000 * channel``; NULL stays NULL, and so does an overflow."""
    return F.try_add(_col(value), F.lit(CHANNEL_OFFSET * channel).cast("bigint"))


def offset_decode(encoded: Column | str) -> tuple[Column, Column]:
    """Return (channel INT, intensity BIGINT) of an offset-encoded value.

    The channel is the quotient truncated toward zero and the intensity the
    remainder modulo 1000 with the sign of the dividend, so 1000 decodes to
    (1, 0) and -1 (encoded 9999) to (0, 999).  A channel that does not fit
    in INT becomes NULL instead of failing the job.
    """
    e = _col(encoded)
    # e - (e % d) is an exact multiple of d, so the division is exact.
    quotient = (e - e % F.lit(CHANNEL_OFFSET)) / F.lit(CHANNEL_OFFSET)
    channel = quotient.try_cast("int")
    intensity = (e % F.lit(INTENSITY_MODULUS)).cast("bigint")
    return channel, intensity


def least_of(a: Column | str, b: Column | str) -> Column:
    """The smaller of two values."""
    return F.least(_col(a), _col(b))


def tuple_text(*cols: Column | str) -> Column:
    """Render values as ``(a,b,c)`` in plain decimal, NULL as empty text."""
    return F.concat(F.lit("("), comma_text(*cols), F.lit(")"))


def comma_text(*cols: Column | str) -> Column:
    """Join values with commas; a NULL keeps its place as empty text.

    ``concat_ws`` alone skips NULLs, which would shift later fields.
    """
    return F.concat_ws(",", *[F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols])


def key_value_text(key: Column, value: Column) -> Column:
    """``key<TAB>value`` as one text line."""
    return F.concat_ws("\t", F.coalesce(key.cast("string"), F.lit("")),
                       F.coalesce(value.cast("string"), F.lit("")))


def space_text(cols: Sequence[Column | str]) -> Column:
    """Join values with single spaces, NULL as empty text."""
    return F.concat_ws(" ", *[F.coalesce(_col(c).cast("string"), F.lit("")) for c in cols])
