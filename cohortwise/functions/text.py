"""Normalisation of manually entered labels."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode space separators (category Zs), which exclude tabs and line breaks.
SPACE_SEPARATORS = (
    "\u0020\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u202f\u205f\u3000"
)


def lower_label(text: Column) -> Column:
    """Trim Unicode space separators and convert to lowercase."""
    return F.lower(F.btrim(text, F.lit(SPACE_SEPARATORS)))


def upper_label(text: Column) -> Column:
    """Trim Unicode space separators and convert to uppercase."""
    return F.upper(F.btrim(text, F.lit(SPACE_SEPARATORS)))
