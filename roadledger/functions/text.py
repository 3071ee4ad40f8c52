"""Text helpers: Persian letter normalisation and itinerary labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadledger import policy

ARABIC_YEH = "ي"
PERSIAN_YEH = "ی"
ARABIC_KAF = "ك"
PERSIAN_KAF = "ک"


def normalise_persian(text: Column) -> Column:
    """Arabic yeh and kaf to their Persian forms, then strip leading and trailing white space.

    Idempotent; NULL stays NULL.
    """
    swapped = F.translate(text, ARABIC_YEH + ARABIC_KAF, PERSIAN_YEH + PERSIAN_KAF)
    return F.regexp_replace(swapped, r"(?U)^\s+|\s+\z", "")


def text_rank(number: Column) -> Column:
    """A number that orders whole numbers as their texts do, so that ``9`` comes after ``10``.

    An aggregation over numbers needs no sort, one over texts does. :func:`ranked_text` gives the text
    back."""
    text = number.cast("string")
    digits = F.translate(text, "-", "")
    rank = F.rpad(digits, 19, "0").cast("decimal(19,0)") * 100 + F.length(digits)
    # A minus sign comes before all digits.
    below = F.lit(str(10**21)).cast("decimal(22,0)")
    return F.when(number < 0, rank - below).otherwise(rank).cast("decimal(22,0)")


def ranked_text(rank: Column) -> Column:
    """The text of the whole number that has this :func:`text_rank`."""
    below = F.lit(str(10**21)).cast("decimal(22,0)")
    padded = F.lpad(F.when(rank < 0, rank + below).otherwise(rank).cast("string"), 21, "0")
    digits = F.substring(padded, F.lit(1), F.substring(padded, 20, 2).cast("int"))
    return F.when(rank < 0, F.concat(F.lit("-"), digits)).otherwise(digits)


def leg_label(from_name: Column, to_name: Column, distance: Column) -> Column:
    """``from : A, to : B, distance: 120``.

    A NULL origin name nulls the label (string ``+`` semantics); a NULL destination name
    prints ``N/A``; a NULL distance prints 0.
    """
    return F.concat(
        F.lit(policy.LABEL_FROM),
        from_name,
        F.lit(policy.LABEL_TO),
        F.coalesce(to_name, F.lit(policy.LABEL_MISSING)),
        F.lit(policy.LABEL_DISTANCE),
        F.coalesce(distance, F.lit(0)).cast("string"),
    )
