"""Text expressions: splitting lines into fields and tokens, tag tests, number checks.

The split rule everywhere is the one of ``java.lang.String.split`` with a single
separator character: every separator starts a new field, leading and inner
empty fields are kept and trailing empty fields are dropped.  So ``"a  b  "``
gives ``a, "", b``, ``" a"`` gives ``"", a``, ``""`` gives one empty field and a
string of separators only gives none.  Nothing is trimmed or case-folded.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Patterns end in \z (absolute end of input): in Java regex "$" also matches before a
# final line terminator, which would let "12.5\n" pass or strip separators before a "\r".
# A finite decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# A decimal integer, optionally signed.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# Characters removed by a Java-style trim: everything up to and including U+0020.
_EDGE_CONTROL = "".join(map(chr, range(0x21)))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_fields(text: Column | str, sep: str) -> Column:
    """Split ``text`` at every ``sep`` (one character) with Java's rule for trailing fields.

    A null text gives an empty list, so callers can ``explode`` or ``size`` it
    without special cases.
    """
    if len(sep) != 1:
        raise ValueError("separator must be one character")
    text = _col(text)
    esc = re.escape(sep)
    stripped = F.rtrim(text, F.lit(sep))
    empty = F.array().cast("array<string>")
    return (
        F.when(text.isNull(), empty)
        .when((text != F.lit("")) & (stripped == F.lit("")), empty)
        .otherwise(F.split(stripped, esc, -1))
    )


def tokens(text: Column | str) -> Column:
    """Word tokens of a message or review: the text split at each single space."""
    return split_fields(text, " ")


def is_mention(token: Column | str) -> Column:
    """A mention is any token starting with '@' (a bare '@' included)."""
    return _col(token).startswith("@")


def is_hashtag(token: Column | str) -> Column:
    """A hashtag is any token starting with '#' (a bare '#' included)."""
    return _col(token).startswith("#")


def java_trim(text: Column | str) -> Column:
    """Remove leading and trailing characters up to U+0020 (tabs, CR and spaces)."""
    return F.btrim(_col(text), F.lit(_EDGE_CONTROL))


def is_decimal(text: Column | str) -> Column:
    """True when the text is a decimal number literal (no NaN, Infinity or hex forms)."""
    return F.coalesce(_col(text).rlike(DECIMAL_PATTERN), F.lit(False))


def finite_double(text: Column | str) -> Column:
    """The text as a double when it is a decimal literal whose value is finite, else null."""
    text = _col(text)
    value = F.when(is_decimal(text), text.try_cast("double"))
    # No decimal literal is NaN, so one comparison is enough; each mention of the value parses it again.
    return F.when(F.abs(value) < F.lit(float("inf")), value)
