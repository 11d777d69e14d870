"""Strict date parsing for text dates held in documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"


def iso_date(text: Column | str) -> Column:
    """The date of a ``YYYY-MM-DD`` string, NULL for any other shape or an impossible date.

    The shape is checked first so that lenient forms such as ``2024-1-5`` or
    ``05/01/2024`` never parse.
    """
    c = F.col(text) if isinstance(text, str) else text
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def english_weekday(d: Column | str, pad: bool = True) -> Column:
    c = F.date_format(F.col(d) if isinstance(d, str) else d, "EEEE")
    return F.rpad(c, 9, " ") if pad else c


def english_month(d: Column | str, pad: bool = True) -> Column:
    c = F.date_format(F.col(d) if isinstance(d, str) else d, "MMMM")
    return F.rpad(c, 9, " ") if pad else c
