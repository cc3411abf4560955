"""Array expressions for response items and tags."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_except,
    array_size,
    coalesce,
    concat,
    lit,
    lower,
    regexp_replace,
    sort_array,
    split,
    transform,
    trim,
    when,
)

from reelmill.functions.text import is_filled, strip_space

# Placeholder for missing tags in the fact table.
NO_TAGS = "no_tags"


def list_length(values: Column) -> Column:
    """Return the array length, or 0 for null."""
    return coalesce(array_size(values), lit(0))


def list_sum(values: Column, measure: Callable[[Column], Column]) -> Column:
    """Sum ``measure`` over an array, treating null arrays and null values as 0."""
    zero = lit(0).cast("bigint")
    total = aggregate(
        values, zero, lambda acc, value: acc + coalesce(measure(value), zero)
    )
    return coalesce(total, zero)


def cumulative_counts(counts: Column, thresholds: Column) -> Column:
    """Count the integers in ``counts`` at or below each of the ascending ``thresholds``.

    Each count follows from the sort position of a value just above the threshold, so a single sort
    covers all thresholds.
    """
    merged = sort_array(
        concat(counts, transform(thresholds, lambda threshold: threshold + 0.5))
    )
    positions = transform(merged, lambda value, pos: when(value % 1 != 0, pos))
    return transform(
        array_compact(positions), lambda pos, threshold_index: pos - threshold_index
    )


def clean_tags(tags: Column) -> Column:
    """Trim each tag and drop null or blank tags."""
    return F.filter(transform(tags, strip_space), is_filled)


def distinct_tags(joined: Column) -> Column:
    """Split, trim, lowercase and deduplicate comma-separated tags; drop blanks and ``NO_TAGS``."""
    # ``split`` recompiles its pattern for every row unless the pattern is a single character.
    is_padded = joined.contains(", ") | joined.contains(" ,")
    unpadded = when(is_padded, regexp_replace(joined, " *+, *+", ",")).otherwise(joined)
    return array_except(split(lower(trim(unpadded)), ","), lit(["", NO_TAGS]))
