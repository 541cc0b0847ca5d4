"""Strict parsing of the staging sale date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole string: one- or two-digit month, one- or two-digit day, four-digit year.
SALE_DATE_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
SALE_DATE_FORMAT = "M/d/yyyy"


def parse_sale_date(col: Column | str) -> Column:
    """Parse ``M/d/yyyy`` text to a date, or NULL when it is no date.

    The shape check rejects blanks, padding, ISO or dotted forms and short
    years; ``try_to_date`` rejects impossible calendar days (2/30) without
    raising under ANSI mode.  Leading zeros are accepted.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(
        c.rlike(SALE_DATE_SHAPE),
        F.try_to_date(c, SALE_DATE_FORMAT),
    )
