"""Case folding that is independent of Unicode version and locale."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z only. Most words have no uppercase letters and skip the slow ``translate``."""
    translated = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.when(text.rlike("[A-Z]"), translated).otherwise(text)
