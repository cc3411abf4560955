"""Unicode-aware text expressions, for cases where Spark's defaults only handle the ASCII space."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    get,
    initcap,
    lit,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    when,
)


def is_filled(text: Column) -> Column:
    """Check that the text is neither null nor empty. Whitespace-only text counts as non-empty."""
    return text.isNotNull() & (text != "")


def regexp_extract_or_null(text: Column, pattern: str) -> Column:
    """Extract the first capture group, or return null if the pattern does not match.

    ``regexp_extract`` returns an empty string instead, and each failed cast of that string incurs
    the cost of an exception.
    """
    return get(regexp_extract_all(text, lit(pattern)), 0)


def strip_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return regexp_extract(text, r"(?Us)\S(?:.*\S)?", 0)


def word_count(text: Column) -> Column:
    """Count words delimited by Unicode whitespace."""
    return regexp_count(text, lit(r"(?U)\S+"))


def title_case(text: Column) -> Column:
    """Convert each run of letters to title case, as in ``Sci-Fi`` and ``3D Art``.

    ``initcap`` only treats spaces as word boundaries, so a temporary space is inserted before each
    run. The common case, a single word already in title case, is returned unchanged.
    """
    spaced = regexp_replace(text, r"\p{L}+", " $0")
    title_cased = regexp_replace(initcap(spaced), r" (?=\p{L})", "")
    return when(text.rlike(r"\A[A-Z][a-z]*+\z"), text).otherwise(title_cased)
