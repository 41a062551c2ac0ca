"""Query string parsing that tolerates malformed URLs."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_INVALID_ESCAPE_PATTERN = "%(?![0-9A-Fa-f]{2})"
_REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"


def extract_query_parameter(url: Column, name: str) -> Column:
    """Return the undecoded value of the first ``name`` parameter, or an empty string if absent."""
    pattern = rf"^[^#?]*+\?(?:[^#]*?&)??{re.escape(name)}(?:=([^&#]*+))?(?:[&#]|\z)"
    return F.regexp_extract(url, pattern, 1)


def decode_query_value(value: Column) -> Column:
    """Decode plus signs and percent escapes once, leaving malformed values unchanged."""
    # Spark decodes invalid UTF-8 to the replacement character instead of failing. Mask existing
    # replacement characters first, so that any in the decoded output indicate invalid bytes.
    masked = F.regexp_replace(value, f"(?i)%EF%BF%BD|{_REPLACEMENT_CHARACTER}", "_")
    is_malformed = value.rlike(_INVALID_ESCAPE_PATTERN) | F.try_url_decode(
        masked
    ).contains(_REPLACEMENT_CHARACTER)
    return (
        F.when(~value.contains("%"), F.replace(value, F.lit("+"), F.lit(" ")))
        .when(is_malformed, value)
        .otherwise(F.try_url_decode(value))
    )
