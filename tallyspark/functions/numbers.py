"""Strict parsing of numbers delivered as text, and plain-notation formatting.

Sales files carry quantities, prices and customer ids as text, and some of it
is damaged (``N/A``, ``1,25``, ``£2.10``, ``12345.0`` as an id).  A value is
accepted only if it matches a strict pattern; the cast that follows never sees
anything the pattern rejects, so ANSI mode cannot raise on dirty rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.functions.text import WHITESPACE_CLASS

_WS = f"[{WHITESPACE_CLASS}]*"

# ``\\z`` is the end of the text; ``$`` would also match before a last line break.

# Optional white space, optional sign, digits with an optional point and
# fraction (or a point and digits), an optional exponent, optional white space.
NUMBER_PATTERN = rf"^{_WS}[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?{_WS}\z"

# Optional white space, optional sign, ASCII digits, optional white space.
INTEGER_PATTERN = rf"^{_WS}[+-]?[0-9]+{_WS}\z"

# The same two patterns with the number itself (without the white space
# around it) as group 1, so one match both checks and trims a value.
_NUMBER_CORE = rf"^{_WS}([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?){_WS}\z"
_INTEGER_CORE = rf"^{_WS}([+-]?[0-9]+){_WS}\z"

# Plain values as most lines carry them (``12``, ``2.50``).  Anything these
# accept the patterns above accept too, with the whole value as the number,
# so they only skip the slower white-space-aware match.
_PLAIN_NUMBER = r"^[0-9]+(\.[0-9]+)?\z"
_PLAIN_INTEGER = r"^[0-9]+\z"

QUANTITY_TYPE = "decimal(14,3)"
PRICE_TYPE = "decimal(18,4)"


def _well_formed(c: Column, plain: str, pattern: str, dtype: str) -> Column:
    # A value that does not match extracts to the empty string, which is
    # never cast.
    core = F.when(c.rlike(plain), c).otherwise(F.regexp_extract(c, pattern, 1))
    return F.when(core != "", core.try_cast(dtype))


def parse_decimal(c: Column, dtype: str) -> Column:
    """Text to ``dtype``, rounded half away from zero; null unless well formed."""
    return _well_formed(c, _PLAIN_NUMBER, _NUMBER_CORE, dtype)


def parse_integer(c: Column) -> Column:
    """Text of plain digits to bigint (``012345`` is 12345); null otherwise."""
    return _well_formed(c, _PLAIN_INTEGER, _INTEGER_CORE, "bigint")


def plain_decimal(c: Column, places: int) -> Column:
    """A decimal rounded half away from zero to ``places`` and written plainly."""
    return F.round(c, places).cast(f"decimal(38,{places})").cast("string")


def trimmed_decimal(c: Column) -> Column:
    """A decimal in plain notation without trailing fraction zeros, keeping one digit
    after the point (``108545.0``, ``12.5``)."""
    s = c.cast("string")
    s = F.when(s.contains("."), F.regexp_replace(s, "0+$", "")).otherwise(F.concat(s, F.lit(".")))
    return F.when(s.endswith("."), F.concat(s, F.lit("0"))).otherwise(s)
