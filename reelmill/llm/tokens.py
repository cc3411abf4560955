"""Tokenize documents and split them into chunks that fit a training sequence."""

from collections.abc import Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from reelmill.llm.hashing import enumerate_lists
from reelmill.llm.steps import Columns, map_texts

ID_TYPE = np.dtype("<u4")

_BLOCK_BYTES = 2**22
_REMEMBERED_WORDS = 2**20
_REMEMBERED_BYTES = 2**24
_WORDS_PER_CALL = 2048
# Contains every kind of ASCII whitespace, to detect whether a tokenizer ignores all of them.
_PROBE_TEXT = " One  two,\tthree's\n\n4 5\v-\f\r\nsix . 7 "


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into chunks of up to ``capacity`` tokens.

    ``tokenizer_path`` points to a ``tokenizers`` JSON file on the driver.
    Returns one row per chunk with ``doc_id``, ``piece`` (the chunk index), ``start`` (the token
    offset), ``length`` and ``ids`` (little-endian unsigned 32-bit integers). Null or blank text
    yields only ``end_id``. Every row gets its own chunks, including duplicates and rows with a
    null id. Other columns are ignored, and empty input gives an empty result.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    definition = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text("utf-8")
    )
    return map_texts(
        docs.select(col("doc_id").cast("long").alias("doc_id"), "text"),
        partial(_pieces, definition, capacity, end_id),
        "doc_id long, piece int, start long, length long, ids binary",
        _BLOCK_BYTES,
    )


def _pieces(
    definition: Broadcast,
    capacity: int,
    end_id: int,
    block: pa.RecordBatch,
    texts: list[bytes],
) -> Iterator[Columns]:
    ids, end_offsets = _get_encoder(definition.value).encode(
        [text.decode(errors="replace") for text in texts]
    )
    ids, token_counts = (
        np.insert(ids, end_offsets, end_id),
        np.diff(end_offsets, prepend=0) + 1,
    )
    doc_indices, chunk_indices = enumerate_lists(-(-token_counts // capacity))
    lengths = np.minimum(token_counts[doc_indices] - chunk_indices * capacity, capacity)
    chunks = [chunk.tobytes() for chunk in np.split(ids, np.cumsum(lengths)[:-1])]
    yield block["doc_id"].take(
        doc_indices
    ), chunk_indices, chunk_indices * capacity, lengths, chunks


class _CachingEncoder:
    """A tokenizer with a bounded cache of token ids for the first words it sees.

    If the tokenizer ignores whitespace, a text's ids are the concatenation of its words' ids, and
    most words are cache hits. Otherwise, whole texts are encoded without the cache.
    """

    def __init__(self, definition: str):
        tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._encode = partial(tokenizer.encode, add_special_tokens=False)
        self._words = pa.array([], pa.large_string())
        self._ids = self._encode_words(self._words)
        pretokenized = self._encode(_PROBE_TEXT.split(), is_pretokenized=True)
        self._drops_white_space = pretokenized.ids == self._encode(_PROBE_TEXT).ids

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the end offset of each text."""
        if not self._drops_white_space:
            ids_by_text = [np.array(self._encode(text).ids, ID_TYPE) for text in texts]
            return np.concatenate(ids_by_text), np.cumsum(
                [len(ids) for ids in ids_by_text]
            )

        words = pc.ascii_split_whitespace(pa.array(texts, pa.large_string()))
        dict_encoded = words.flatten().dictionary_encode()
        ids_by_word = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return (
            ids_by_word.flatten().to_numpy(),
            ids_by_word.offsets.take(words.offsets[1:]).to_numpy(),
        )

    def _ids_of(self, words: pa.Array) -> pa.LargeListArray:
        # To save memory, build the hash table on the block's words and probe with the larger cache.
        positions = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[positions[positions >= 0]] = np.flatnonzero(positions >= 0)
        new_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        if (
            len(self._words) < _REMEMBERED_WORDS
            and self._words.nbytes < _REMEMBERED_BYTES
        ):
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        ids, token_counts = [np.empty(0, ID_TYPE)], [[0]]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL].to_pylist()
            encoding = self._encode(batch, is_pretokenized=True)
            ids.append(np.array(encoding.ids, ID_TYPE))
            token_counts.append(
                np.bincount(np.array(encoding.word_ids, int), minlength=len(batch))
            )
        return pa.LargeListArray.from_arrays(
            np.concatenate(token_counts).cumsum(), np.concatenate(ids)
        )


_get_encoder = lru_cache(maxsize=1)(_CachingEncoder)
