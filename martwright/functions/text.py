"""Text normalisation used by the data-quality and entity queries."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode-aware white space (Java regex flag U makes \s match it).
_EDGE_SPACE = r"(?U)^\s+|\s+$"
_INNER_SPACE = r"(?U)\s+"
# Only space, tab, CR and LF count as blank content in staging profiles.
_BLANK_ONLY = r"^[ \t\r\n]*\z"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def normalise_email(col: Column | str) -> Column:
    """Email with outer white space removed and letters lower-cased; NULL if empty."""
    e = F.lower(F.regexp_replace(_c(col), _EDGE_SPACE, ""))
    return F.when(e != "", e)


def fold_name(col: Column | str) -> Column:
    """Folded store or supplier name.

    Outer white space removed, inner runs of white space made one blank,
    '&' written 'and', then lower case.
    """
    trimmed = F.regexp_replace(_c(col), _EDGE_SPACE, "")
    single = F.regexp_replace(trimmed, _INNER_SPACE, " ")
    return F.lower(F.replace(single, F.lit("&"), F.lit("and")))


def is_blank(col: Column | str) -> Column:
    """True for non-null text that is empty or only space, tab, CR or LF."""
    c = _c(col)
    return c.isNotNull() & c.rlike(_BLANK_ONLY)
