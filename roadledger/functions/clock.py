"""Free-text clock times (``H:m``) as native column expressions.

Clock columns of work forms are typed by hand: hours and minutes often unpadded (``7:5``),
sometimes with seconds (``8:30:15``) or no colon at all (``800``). The report reads them as an
``HHMM`` integer in a particular way, reproduced by :func:`report_hhmm`: pad a one-character
last part with a zero after the first colon, then drop every colon and read the digits.
``7:5`` becomes 705, ``8:30:5`` becomes 805, ``8:30:15`` 83015, ``8:`` 8 and ``:`` 0. Hours are
never padded, so the value is an ordering key, not minutes since midnight.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A well-formed clock: one or two ASCII digits, a colon, one or two ASCII digits.
_WELL_FORMED = r"^([0-9]{1,2}):([0-9]{1,2})\z"


def has_colon(text: Column) -> Column:
    """True when the right-trimmed text contains a colon; NULL for NULL."""
    return F.rtrim(text).contains(":")


def report_hhmm(text: Column) -> Column:
    """The report's integer reading of a clock text; NULL for NULL or a text with no colon.

    The reading is: when the part after the last colon is one character, keep the part
    before the first colon, a zero and that character; otherwise drop the colons. It is
    built from ``substring_index`` and ``length``, which cost far less per row than a
    regular expression.
    """
    trimmed = F.rtrim(text)
    first = F.substring_index(trimmed, ":", 1)
    last = F.substring_index(trimmed, ":", -1)
    undotted = F.replace(trimmed, F.lit(":"), F.lit(""))
    digits = F.when(F.length(last) == 1, F.concat(first, F.lit("0"), last)).otherwise(undotted)
    value = F.when(digits == "", F.lit(0)).otherwise(digits.try_cast("int"))
    return F.when(trimmed.contains(":"), value)


def is_valid_clock(text: Column) -> Column:
    """NULL, or after trimming trailing spaces ``h:m`` with hour <= 23 and minute <= 59."""
    trimmed = F.rtrim(text)
    hour = F.regexp_extract(trimmed, _WELL_FORMED, 1)
    minute = F.regexp_extract(trimmed, _WELL_FORMED, 2)
    shaped = trimmed.rlike(_WELL_FORMED)
    in_range = (hour.try_cast("int") <= 23) & (minute.try_cast("int") <= 59)
    return text.isNull() | F.coalesce(shaped & in_range, F.lit(False))
