"""Shuffle small per-word records of a corpus in compressed batches.

As individual Spark rows, these records would be several times the size of the text. Instead, all
records from one block to one bucket are serialized into a single row (a parcel) and compressed
column by column, at about ten bytes per record. Spark still handles partitioning, shuffling and
retries.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from reelmill.llm.hashing import BASE, is_group_start, repeated, mix64
from reelmill.llm.steps import Columns, map_groups

# Equal-length arrays keyed by column name.
RecordArrays = dict[str, np.ndarray]

_BUCKET_RECORDS = 2**19
# A record's bucket offset within the bucket range identified by its parcel's address.
_REST = "bucket_rest"


def take(records: RecordArrays, indexer: np.ndarray) -> RecordArrays:
    """Select records by integer indices or a boolean mask."""
    return {name: column[indexer] for name, column in records.items()}


def salt_duplicates(keys: np.ndarray, block_key: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of a block's records to emit and the salt to add to each one's hash.

    Only the first occurrence of a key goes to its regular bucket (salt 0), for comparison with
    other blocks. All occurrences of a duplicated key, including the first, are also emitted with a
    block-specific salt, for comparison with each other. This limits skew: a regular bucket
    receives a key at most once per block, however frequent the key is.
    """
    duplicates = repeated(keys)
    is_first = np.ones(len(keys), bool)
    is_first[duplicates] = False
    is_first[duplicates[np.unique(keys[duplicates], return_index=True)[1]]] = True
    indices = np.concatenate([np.flatnonzero(is_first), duplicates])
    salts = np.zeros(len(indices), np.uint64)
    salts[len(indices) - len(duplicates) :] = mix64(np.array([block_key])) + BASE | 1
    return indices, salts


@dataclass(frozen=True)
class Parcels:
    """Hash-partitions records with the NumPy dtypes in ``fields`` into ``buckets`` buckets.

    Each block produces at most ``fan_out`` parcels, so they stay large enough to compress. With
    more buckets than that, parcels are first shuffled by bucket range and then repartitioned
    within each range.
    """

    fields: dict[str, str]
    buckets: int
    fan_out: int = 1024

    @classmethod
    def sized_for(
        cls, spark: SparkSession, fields: dict[str, str], num_records: float
    ) -> "Parcels":
        """Create an instance whose buckets fit in task memory and divide evenly across tasks."""
        num_partitions = _get_shuffle_partitions(spark)
        return cls(
            fields,
            num_partitions
            * max(1, math.ceil(num_records / _BUCKET_RECORDS / num_partitions)),
        )

    @property
    def schema(self) -> str:
        """The schema of the rows returned by ``wrap``."""
        return "address int, " + ", ".join(f"{name} binary" for name in self._types)

    def wrap(self, records: RecordArrays, hashes: np.ndarray) -> Columns:
        """Serialize records into parcels, routing equal ``hashes`` to the same bucket."""
        return self._wrap(
            records, (hashes % self.buckets).view(np.int64), self._spans[0]
        )

    def deliver(
        self, parcels: DataFrame, func: Callable[[RecordArrays], Columns], schema: str
    ) -> DataFrame:
        """Shuffle the parcels and apply ``func`` to each bucket's records, which are unordered."""
        for span, next_span in pairwise(self._spans):
            parcels = _map_by_address(
                parcels, partial(self._relay, span, next_span), self.schema
            )
        return _map_by_address(
            parcels, lambda group: func(self._unwrap(group, self.fields)), schema
        )

    @property
    def _types(self) -> dict[str, str]:
        return {**self.fields, _REST: np.min_scalar_type(self._spans[0]).name}

    @property
    def _spans(self) -> list[int]:
        """The number of buckets a parcel covers at each shuffle stage."""
        spans = [1]
        while spans[0] * self.fan_out < self.buckets:
            spans.insert(0, spans[0] * self.fan_out)
        return spans

    def _relay(self, span: int, next_span: int, parcels: pa.Table) -> Columns:
        records = self._unwrap(parcels, self._types)
        buckets = parcels["address"][0].as_py() // span * span + records.pop(
            _REST
        ).astype(np.int64)
        return self._wrap(records, buckets, next_span)

    def _wrap(self, records: RecordArrays, buckets: np.ndarray, span: int) -> Columns:
        range_ids = buckets // span
        order = np.argsort(range_ids.astype(np.uint16), kind="stable")
        records = {**records, _REST: buckets - range_ids * span}
        columns = [
            records[name].astype(dtype, copy=False)[order]
            for name, dtype in self._types.items()
        ]
        range_ids = range_ids[order]
        starts = np.flatnonzero(is_group_start(range_ids))
        # A parcel can be routed through any address in its range. Choose one by an
        # order-independent hash of its content, so task retries are deterministic.
        offsets = (mix64(np.add.reduceat(columns[0], starts)) % span).view(np.int64)
        bounds = list(pairwise([*starts.tolist(), len(order)]))
        return [
            range_ids[starts] * span + offsets,
            *(_compress(column, bounds) for column in columns),
        ]

    @staticmethod
    def _unwrap(parcels: pa.Table, dtypes: dict[str, str]) -> RecordArrays:
        return {
            name: _decompress(parcels[name].to_pylist(), dtype)
            for name, dtype in dtypes.items()
        }


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _map_by_address(
    parcels: DataFrame, func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    # With so few addresses, hash partitioning would make some partitions several times larger.
    partitioned = parcels.repartitionById(
        _get_shuffle_partitions(parcels.sparkSession), "address"
    )
    return map_groups(partitioned, ["address"], func, schema)


def _compress(column: np.ndarray, bounds: list[tuple[int, int]]) -> list[bytes]:
    # Split values into byte planes so that unused bytes compress to almost nothing.
    planes = np.ascontiguousarray(column.view(np.uint8).reshape(-1, column.itemsize).T)
    compressor = zstandard.ZstdCompressor(level=1)
    return [
        compressor.compress(planes[:, start:end].tobytes()) for start, end in bounds
    ]


def _decompress(payloads: list[bytes], dtype: str) -> np.ndarray:
    decompress = zstandard.ZstdDecompressor().decompress
    itemsize = np.dtype(dtype).itemsize
    planes = [
        np.frombuffer(decompress(payload), np.uint8).reshape(itemsize, -1)
        for payload in payloads
    ]
    return np.stack(list(np.hstack(planes)), axis=1).view(dtype).ravel()
