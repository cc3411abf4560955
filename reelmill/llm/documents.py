"""Document keys and ordering, which determine the row to keep during deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
)

from reelmill.llm.sifting import split_by_bloom_filter
from reelmill.llm.steps import keep
from reelmill.operators.joins import join_groups


def assign_document_keys(docs: DataFrame) -> DataFrame:
    """Return each row as ``key``, ``doc_id``, ``text`` and ``row``, a struct of all its columns.

    Every row counts as a document, even if its id is null or duplicated. Keys are unique and
    increase with ``doc_id``; nulls sort last, and ties are broken by the SHA-256 of the text. If
    all ids are unique and non-null, they are used directly as keys to avoid sorting the corpus.
    """
    df = docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        col("text").cast("string").alias("text"),
        struct("*").alias("row"),
    )
    id_counts = df.groupBy("doc_id").count()
    if not id_counts.filter(col("doc_id").isNull() | (col("count") > 1)).count():
        return df.withColumn("key", col("doc_id"))
    # A unique row id lets the sort spread a heavily duplicated row across partitions.
    indexed = keep(df.drop("text").withColumn("key", monotonically_increasing_id()))
    text = col("row.text").cast("string")
    ordered = indexed.orderBy(asc_nulls_last("doc_id"), sha2(text, 256), "key")
    return keep(ordered.withColumn("key", monotonically_increasing_id())).withColumn(
        "text", text
    )


def join_annotations(
    docs: DataFrame, annotations: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join documents to their annotations on ``key`` without sorting the texts.

    Annotations are much smaller than the texts but still grow with the corpus, so this uses a
    shuffle hash join rather than a broadcast.
    """
    return docs.join(annotations.hint("shuffle_hash"), "key", how)


def mark_first_in_group(members: DataFrame, group_col: str) -> DataFrame:
    """Add ``group_size``, ``keep_id`` and a first-in-group ``kept`` flag to materialised rows."""
    duplicate_groups = keep(
        members.groupBy(group_col)
        .agg(
            F.min("key").alias("first_key"),
            F.min("doc_id").alias("keep_id"),
            count("*").alias("group_size"),
        )
        .filter(col("group_size") > 1)
    )
    joined = join_groups(
        members,
        duplicate_groups,
        [group_col],
        "left",
        spread_by=["key"],
        size="group_size",
    )
    marked_docs = joined.withColumns(
        {
            "keep_id": coalesce("keep_id", "doc_id"),
            "group_size": coalesce("group_size", lit(1)),
            "kept": col("key") == coalesce("first_key", "key"),
        }
    )
    return marked_docs.drop("first_key")


def select_kept_rows(keyed_docs: DataFrame, marked_docs: DataFrame) -> DataFrame:
    """Return the original rows kept by ``mark_first_in_group``, shuffling only a few of them."""
    dropped_keys = keep(marked_docs.filter(~col("kept")).select("key"))
    candidates, non_candidates = split_by_bloom_filter(keyed_docs, dropped_keys, "key")
    false_positives = candidates.join(dropped_keys, "key", "left_anti")
    return non_candidates.select("row.*").union(false_positives.select("row.*"))
