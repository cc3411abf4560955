"""Mix sources to target weights by upsampling and downsampling their documents.

A source's sampling rate is its target divided by its size. Each document is emitted floor(rate)
times, plus once more with probability equal to the fractional part. Sampling uses a hash of the
document, so it is deterministic across reruns and task retries. Only per-source totals are
shuffled, unless there are too many sources to broadcast their rates.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from reelmill.llm.steps import keep
from reelmill.operators.joins import join_summary
from reelmill.operators.ranking import add_row_numbers
from reelmill.operators.sizes import create_local_dataframe

_WORD = r"[^\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Mixture:
    """Configuration for how many words each source contributes to the mix."""

    # Either weights by source (unlisted sources get 0), or a sequence of weights assigned
    # round-robin to the sources in code point order, nulls last.
    weights: Mapping[str | None, float] | Sequence[float]
    # Output size as a multiple of the corpus size.
    budget: float = 1.0
    # Cap on each target as a multiple of its source's size. The excess is redistributed by weight.
    max_rate: float = 3.0
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.budget, self.max_rate) < 0:
            raise ValueError("weights must be given, and nothing may be negative")


def compute_source_targets(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute ``weight``, ``source_size`` in words, ``target`` and ``rate`` per ``source``."""
    sizes = docs.groupBy(_source_column()).agg(
        F.sum(_word_count()).alias("source_size")
    )
    sources = keep(_with_weights(keep(sizes), mixture.weights))
    uncapped_target = col("weight") * _words_per_weight(sources, mixture)
    rate = coalesce(try_divide(uncapped_target, "source_size"), lit(0.0))
    return sources.withColumns(
        {
            "target": least(
                uncapped_target, col("source_size") * float(mixture.max_rate)
            ),
            "rate": least(rate, lit(float(mixture.max_rate))),
        }
    )


def plan_copies(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute how many copies of each row to emit, given its ``doc_id``, ``text`` and ``source``.

    Returns ``row`` (a struct of all input columns, whatever their names), ``size`` in words,
    ``copies`` and the columns of ``compute_source_targets``. Null or blank text has size 0, and a
    source with no words gets no copies. Null is treated as a regular source. Rows with the same id
    (including null) and text share a random draw, but each counts towards the source size. Long
    texts are not truncated, and empty input gives empty output.
    """
    sample_hash = xxhash64(lit(mixture.seed), col("doc_id").cast("long"), "text")
    rows = docs.select(
        struct("*").alias("row"),
        _source_column(),
        _word_count().alias("size"),
        (shiftrightunsigned(sample_hash, 11) / 2**53).alias("draw"),
    )
    rows_with_rates = join_summary(
        rows,
        compute_source_targets(docs, mixture),
        ["source"],
        spread_by=["draw"],
        nulls_match=True,
    )
    base_copies = floor("rate")
    extra_copy = (col("draw") < col("rate") - base_copies).cast("int")
    return rows_with_rates.withColumn(
        "copies", (base_copies + extra_copy).cast("int")
    ).drop("draw")


def mix_sources(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Emit each row, unchanged, the number of times computed by ``plan_copies``."""
    exploded_copies = explode(array_repeat(lit(0), col("copies")))
    return plan_copies(docs, mixture).select("row", exploded_copies).select("row.*")


def _source_column() -> Column:
    return col("source").cast("string").alias("source")


def _word_count() -> Column:
    return coalesce(regexp_count("text", lit(_WORD)), lit(0)).cast("long")


def _with_weights(sizes: DataFrame, weights: Mapping | Sequence) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_rows = [(source, float(weight)) for source, weight in weights.items()]
        weights_df = create_local_dataframe(
            sizes.sparkSession, weight_rows, "source string, weight double"
        )
        sizes = join_summary(
            sizes,
            weights_df,
            ["source"],
            "left",
            spread_by=["source"],
            nulls_match=True,
        )
        weight = coalesce("weight", lit(0.0))
    else:
        sizes = add_row_numbers(sizes, [], [asc_nulls_last("source")], "place")
        weight_array = lit([float(weight) for weight in weights])
        weight = weight_array[((col("place") - 1) % len(weights)).cast("int")]
    return sizes.select("source", weight.alias("weight"), "source_size")


def _words_per_weight(sources: DataFrame, mixture: Mixture) -> float:
    """Compute the words per unit of weight after redistributing the excess of capped sources."""
    words_per_unit, prev_n_capped = 0.0, None
    while True:
        is_capped = (
            col("source_size") * float(mixture.max_rate)
            <= col("weight") * words_per_unit
        )
        # Decimal sums are order-independent, so reruns give bit-identical results.
        uncapped_weight = when(~is_capped, col("weight").cast("decimal(38,18)"))
        total_size, n_capped, capped_size, remaining_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, col("source_size")).otherwise(0)),
            F.sum(uncapped_weight),
        ).first()
        if n_capped == prev_n_capped or not remaining_weight:
            return words_per_unit
        remaining_budget = mixture.budget * total_size - mixture.max_rate * capped_size
        words_per_unit = max(words_per_unit, remaining_budget / float(remaining_weight))
        prev_n_capped = n_capped
