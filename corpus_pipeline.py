"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a Spark session, the previous stage's output and the input folder. All stages but
the last preserve the input schema. Null ids, texts, languages or sources, duplicate rows, texts of
any length, extra columns and empty tables are all accepted; each stage documents how it handles
them.
"""

from pyspark.sql import DataFrame, SparkSession

from reelmill.llm.exact_dedup import drop_exact_duplicates
from reelmill.llm.language_id import filter_identified, train_languages
from reelmill.llm.mixing import mix_sources
from reelmill.llm.near_dedup import drop_near_duplicates
from reelmill.llm.near_links import SimilarityConfig
from reelmill.llm.queries import MIXTURE, build_packing_manifest, read_corpus
from reelmill.llm.steps import keep


def language_id(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose language is identified by a model trained on the corpus labels.

    Null texts and texts without letters are dropped. Filtering uses the prediction rather than the
    document's own label, which may be null or wrong.
    """
    return filter_identified(docs, train_languages(docs))


def exact_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate on whitespace-normalised text, keeping the lowest id (nulls last)."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the lowest id per group. Blank texts are always kept."""
    return drop_near_duplicates(docs, SimilarityConfig(threshold=0.8, shingle_words=5))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, including the null source.

    Upsampled copies are identical rows.
    """
    return mix_sources(docs, MIXTURE)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each segment of each row, including copies, a position in a training sequence."""
    return build_packing_manifest(docs)


STAGES = [
    ("language_id", language_id),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mixing", mixing),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the input corpus, materialising each result in the shared folder."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir))
    return docs
