"""Predefined corpus queries. Each takes a session and a folder of tables and scans a full table.

Where SQL can express a query, ``sql/<name>.sql`` defines its expected result in plain DuckDB SQL.
"""

import os
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2

from reelmill.llm import vector_search
from reelmill.llm.exact_dedup import exact_duplicate_groups
from reelmill.llm.html_extraction import extract_main_text
from reelmill.llm.language_id import identify_languages, train_languages
from reelmill.llm.license_scan import scan_licenses
from reelmill.llm.line_dedup import remove_repeated_lines
from reelmill.llm.mixing import Mixture, plan_copies
from reelmill.llm.near_dedup import near_duplicate_groups
from reelmill.llm.near_links import SimilarityConfig
from reelmill.llm.packing import pack_pieces
from reelmill.llm.substring_dedup import remove_repeated_spans
from reelmill.llm.tokens import tokenize_and_split

MIXTURE = Mixture(weights=(5, 2, 1), budget=1.0, max_rate=3.0)
SEQUENCE_TOKENS = 2048
TOKENIZER_NAME = "word_bpe_49k.json"


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's near-duplicate group (Jaccard >= 0.85 on five-word shingles)."""
    return near_duplicate_groups(
        read_corpus(spark, folder), SimilarityConfig(threshold=0.85)
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines within one word edit of an earlier line from each document."""
    return remove_repeated_lines(read_corpus(spark, folder), max_edits=1).drop(
        "removed_lines"
    )


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove previously seen 20-word spans and return each document's counts and text checksum."""
    deduplicated = remove_repeated_spans(read_corpus(spark, folder), window=20)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in 2048-token training sequences."""
    return build_packing_manifest(read_corpus(spark, folder))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    fold = crc32(col("doc_id").cast("string")) % 4
    docs = read_corpus(spark, folder).withColumn("held_out", fold.eqNullSafe(2))
    model = train_languages(docs.filter(~col("held_out")))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's sampled word count, with source weights cycling through 5, 2, 1."""
    sampling_plan = plan_copies(read_corpus(spark, folder), MIXTURE)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return sampling_plan.select(
        "row.doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten other embeddings by inner product for every hundredth embedding."""
    vectors = vector_search.quantize(read_corpus(spark, folder, "embeddings"))
    queries = vectors.filter(col("vec_id") % 100 == 0)
    return vector_search.search_index(vector_search.build_index(vectors), queries, k=10)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace differences."""
    return exact_duplicate_groups(read_corpus(spark, folder))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_corpus(spark, folder, "pages"))


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses mentioned in each document."""
    return scan_licenses(read_corpus(spark, folder)).drop("detections")


def build_packing_manifest(
    docs: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Tokenize and pack documents, replacing token IDs with a checksum to avoid shuffling them.

    Defaults to the tokenizer in the folder set by the ``TOKENIZER_DIR`` environment variable.
    """
    tokenizer_path = tokenizer_path or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    pieces = tokenize_and_split(docs, tokenizer_path, SEQUENCE_TOKENS)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def read_corpus(
    spark: SparkSession, folder: str, table: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``embeddings`` table."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def get_sql(name: str) -> str:
    """Return the SQL statement in ``sql/<name>.sql``."""
    return (files(__package__) / "sql" / f"{name}.sql").read_text("utf-8")
