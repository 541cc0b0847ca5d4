"""Column-level functions: every one returns a JVM-side Column expression."""

from martwright.functions.dates import parse_sale_date
from martwright.functions.text import fold_name, is_blank, normalise_email

__all__ = ["parse_sale_date", "fold_name", "is_blank", "normalise_email"]
