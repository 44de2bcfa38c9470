"""String expressions for request paths and log messages, plus column name normalization."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def snake_case(name: str) -> str:
    """Lowercase a name, inserting an underscore at each lowercase-to-uppercase boundary."""
    return re.sub(r"(?<=[a-z])(?=[A-Z])", "_", name).lower()


def snake_case_columns(df: DataFrame) -> DataFrame:
    """Rename every column to snake_case."""
    return df.toDF(*map(snake_case, df.columns))


def normalize_route(path: Column | str) -> Column:
    """Strip the query string from a path and replace each all-digit segment with ``:id``."""
    return F.regexp_replace(
        F.substring_index(path, "?", 1), r"(?<![^/])[0-9]++(?![^/])", ":id"
    )


def mask_ids(text: Column, placeholder: str) -> Column:
    """Replace each ASCII alphanumeric token that contains a digit with ``placeholder``."""
    # Anchoring at the token start and avoiding backtracking keeps matching linear-time.
    return F.regexp_replace(
        text, r"(?<![A-Za-z0-9])[A-Za-z]*+[0-9][A-Za-z0-9]*+", placeholder
    )


def message_signature(message: Column | str) -> Column:
    """Return the first line of a message, with numbers and ids masked as ``#``."""
    first_line = F.substring_index(F.substring_index(message, "\n", 1), "\r", 1)
    return mask_ids(F.trim(first_line), "#")


def contains_ignore_case(text: Column, term: str) -> Column:
    """Check whether the text contains the literal ``term``, ignoring ASCII case only."""
    escaped_term = "".join(f"\\x{{{ord(char):x}}}" for char in term)
    return text.rlike(f"(?i){escaped_term}")
