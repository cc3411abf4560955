"""Language identification with hyperdimensional profiles.

The method is from Joshi, Halseth and Kanerva, "Language geometry using random indexing" (2016).
Each letter has a fixed random vector of +1 and -1. A trigram is encoded by binding (multiplying)
its letter vectors, each rotated by its position. A text's profile bundles (sums) its trigram
vectors, and a language's prototype bundles those of all its labelled texts. The predicted language
is the one whose prototype has the highest cosine similarity to the profile.

Trigrams are weighted by the square root of their count so that frequent ones do not dominate.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from hashlib import shake_128

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, posexplode

from reelmill.llm.hashing import is_group_start
from reelmill.llm.steps import Columns, keep, map_texts, prepare_workers, slice_by_size

UNDETERMINED = "und"
# Limit the number of prototypes because they are broadcast.
MAX_LANGUAGES = 2048

# A trigram packs three code points into one integer. Code 0 marks a word boundary.
_LETTER_BITS = 21
_TRIGRAM_BATCH_SIZE = 256
_BLOCK_BYTES = 2**21
# Minimum size assumed per text when batching, since even a short text needs a full profile.
_MIN_TEXT_BYTES = 2**11


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: ``languages`` in ascending order, with one ``prototypes`` row each."""

    languages: list[str]
    prototypes: np.ndarray

    @property
    def chance_score(self) -> float:
        """Noise threshold: three standard deviations of the cosine between random vectors."""
        return 3 / self.prototypes.shape[1] ** 0.5


def train_languages(docs: DataFrame, dimensions: int = 4096) -> LanguageModel:
    """Train one prototype per ``lang`` on the full ``text`` of rows where both are non-null.

    Duplicate rows are all counted, and other columns are ignored. Languages whose texts contain no
    letters are skipped, and empty input produces a model with no languages.
    """
    if dimensions < 8 or dimensions % 8:
        raise ValueError("dimensions must be a positive multiple of 8")
    labelled = docs.select(col("lang").cast("string").alias("lang"), "text").dropna()
    counts = (
        map_texts(labelled, _count_by_language, "lang string, trigram long, count long")
        .groupBy("lang", "trigram")
        .agg(F.sum("count").alias("count"))
        .sortWithinPartitions("lang")
    )
    partial_sums = counts.mapInArrow(
        partial(_bundle_counts, dimensions), "lang string, part array<long>"
    )
    sums = keep(
        partial_sums.select("lang", posexplode("part").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
    )
    if sums.count() > MAX_LANGUAGES * dimensions:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} different values")
    table = sums.toArrow().sort_by([("lang", "ascending"), ("dimension", "ascending")])
    prototypes = table["value"].to_numpy().reshape(-1, dimensions).astype(np.float64)
    return LanguageModel(table["lang"].unique().to_pylist(), prototypes)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (cosine similarity, clipped at 0) from the full ``text``.

    The result is ``und`` with score 0 if the text is null or has no letters, or if the model has
    no languages. Ties go to the language that sorts first. Existing columns with these two names
    are overwritten; other columns and duplicate rows are preserved. Empty input gives empty output.
    """
    prediction = _predict_language(docs.sparkSession, model)
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def filter_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the rows, unchanged, whose language score is at least ``model.chance_score``.

    If the model has no languages to score against, keep every text that contains a letter.
    """
    if not model.languages:
        return docs.filter(col("text").rlike(r"\p{L}"))
    return docs.filter(
        _predict_language(docs.sparkSession, model)["score"] >= model.chance_score
    )


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    prepare_workers(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    @arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        texts = texts.fill_null(b"")
        sizes = np.maximum(pc.binary_length(texts).to_numpy(), _MIN_TEXT_BYTES)
        blocks = (
            texts[block_slice].to_pylist()
            for block_slice in slice_by_size(sizes, _BLOCK_BYTES)
        )
        return pa.concat_arrays(
            [_nearest_languages(block, broadcast_model.value) for block in blocks]
        )

    return predict(col("text").cast("string").cast("binary"))


def _nearest_languages(texts: list[bytes], model: LanguageModel) -> pa.StructArray:
    predictions = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    text_ids, trigrams, counts = _count_trigrams(texts)
    if model.languages and len(text_ids):
        scorable_ids = np.unique(text_ids)
        profiles = _bundle(text_ids, trigrams, counts, model.prototypes.shape[1])[
            scorable_ids
        ]
        profiles = profiles.astype(np.float64)
        norms = np.outer(
            np.linalg.norm(profiles, axis=1), np.linalg.norm(model.prototypes, axis=1)
        )
        cosines = profiles @ model.prototypes.T / np.maximum(norms, 1)
        predictions[scorable_ids] = np.array(model.languages, object)[
            cosines.argmax(axis=1)
        ]
        scores[scorable_ids] = cosines.max(axis=1).clip(0, 1)
    return pa.StructArray.from_arrays(
        [pa.array(predictions, pa.string()), scores], ["lang", "score"]
    )


def _count_by_language(block: pa.RecordBatch, texts: list[bytes]) -> Iterator[Columns]:
    by_language: dict[str, list[bytes]] = {}
    for language, text in zip(block["lang"].to_pylist(), texts):
        by_language.setdefault(language, []).append(text)
    language_ids, trigrams, counts = _count_trigrams(
        [b" ".join(group) for group in by_language.values()]
    )
    yield pa.array(list(by_language)).take(language_ids), trigrams, counts


def _bundle_counts(
    dimensions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        languages = batch["lang"].dictionary_encode()
        columns = (languages.indices, batch["trigram"], batch["count"])
        partial_sums = _bundle(
            *(column.to_numpy() for column in columns), dimensions, np.float64
        )
        yield pa.record_batch(
            {"lang": languages.dictionary, "part": list(partial_sums.astype(np.int64))}
        )


def _count_trigrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count lowercase trigrams centred on a letter. Return text indices, trigrams and counts."""
    decoded = [text.decode(errors="replace") + " " for text in texts]
    codes = np.frombuffer("".join([" ", *decoded, " "]).encode("utf-32-le"), np.int32)
    unique_codes = np.flatnonzero(np.bincount(codes))
    lowercase_codes = [
        ord(char.lower()[0]) if char.isalpha() else 0 for char in map(chr, unique_codes)
    ]
    # Index only the letters in this block, since narrower integers sort faster.
    alphabet, alphabet_indices = np.unique(lowercase_codes, return_inverse=True)
    shape = (len(texts), len(alphabet), len(alphabet), len(alphabet))
    dtype = np.promote_types(
        np.min_scalar_type(-int(np.prod(shape, dtype=object))), np.int32
    )
    code_to_index = np.zeros(unique_codes[-1] + 1, dtype)
    code_to_index[unique_codes] = alphabet_indices
    letters = code_to_index[codes]

    flat_indices = np.repeat(
        np.arange(len(texts), dtype=dtype), [len(text) for text in decoded]
    )
    for shifted_letters in (letters[:-2], letters[1:-1], letters[2:]):
        flat_indices *= len(alphabet)
        flat_indices += shifted_letters
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    text_ids, *letter_indices = np.unravel_index(flat_indices, shape)
    trigrams = sum(
        alphabet[letter] << _LETTER_BITS * pos
        for pos, letter in enumerate(letter_indices)
    )
    has_centre_letter = letter_indices[1] > 0
    return (
        text_ids[has_centre_letter],
        trigrams[has_centre_letter],
        counts[has_centre_letter],
    )


def _bundle(
    group_ids: np.ndarray,
    trigrams: np.ndarray,
    counts: np.ndarray,
    dimensions: int,
    dtype=np.float32,
) -> np.ndarray:
    """Sum weighted trigram vectors per group. Integer weights keep the sum exact in any order."""
    # In order of first appearance, neighbouring trigrams tend to belong to the same few texts.
    encoded = pa.array(trigrams).dictionary_encode()
    batch_ids, columns = np.divmod(encoded.indices.to_numpy(), _TRIGRAM_BATCH_SIZE)
    order = np.argsort(
        batch_ids.astype(np.min_scalar_type(batch_ids.max())), kind="stable"
    )
    unique_trigrams = encoded.dictionary.to_numpy()
    sqrt_weights = np.rint(2 * np.sqrt(counts))

    profiles = np.zeros((group_ids.max() + 1, dimensions), dtype)
    for batch_id, entries in enumerate(
        np.split(order, np.flatnonzero(is_group_start(batch_ids[order]))[1:])
    ):
        vectors = _bind(
            unique_trigrams[batch_id * _TRIGRAM_BATCH_SIZE :][:_TRIGRAM_BATCH_SIZE],
            dimensions,
        )
        batch_groups, rows = np.unique(group_ids[entries], return_inverse=True)
        weights = np.zeros((len(batch_groups), len(vectors)), dtype)
        weights[rows, columns[entries]] = sqrt_weights[entries]
        profiles[batch_groups] += weights @ vectors.astype(dtype)
    return profiles


def _bind(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    # Encoding -1 as a set bit turns element-wise multiplication into XOR.
    bits = np.zeros((len(trigrams), dimensions // 8), np.uint8)
    for pos in range(3):
        letters = (trigrams >> _LETTER_BITS * pos) % 2**_LETTER_BITS
        bits ^= np.array(
            [_letter_hypervector(code, pos, dimensions) for code in letters.tolist()]
        )
    return 1 - 2 * np.unpackbits(bits, axis=1).view(np.int8)


@lru_cache(maxsize=2**15)
def _letter_hypervector(code: int, rotation: int, dimensions: int) -> np.ndarray:
    random_bytes = shake_128(code.to_bytes(4, "little")).digest(dimensions // 8)
    return np.packbits(
        np.roll(np.unpackbits(np.frombuffer(random_bytes, np.uint8)), rotation)
    )
