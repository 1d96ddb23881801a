"""Find the few keys shared by multiple owners in a large set of mostly unique keys.

With one row per key, row overhead would dominate the shuffle and hashing unique keys would dominate the runtime.
Instead, keys are packed into arrays, one per batch and shard, and each shard finds its duplicates with a single sort.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from parwatch.llm.batches import slices

SHARD_KEYS = 2**18

_SHARD_BATCH_SCHEMA = "shard BIGINT, keys ARRAY<BIGINT>, owners ARRAY<BIGINT>"
_NO_OWNER = -1


def find_shared_keys(owner_keys_df: DataFrame, n_keys: int) -> DataFrame:
    """Return ``key`` and ``owner`` for every duplicated entry of ``keys``, given about ``n_keys`` entries in total.

    Keys must be uniformly distributed hashes and owners non-negative integers. A key's home shard receives it at most
    once per batch, however many rows contain it. Shard assignment depends on the batch, so a retried task must receive
    its rows in the same order.
    """
    n_partitions = int(
        owner_keys_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_shards = max(n_keys // SHARD_KEYS, n_partitions)
    sharded_df = owner_keys_df.select("owner", "keys").mapInArrow(
        partial(_shard_batches, n_shards), _SHARD_BATCH_SCHEMA
    )
    return sharded_df.groupBy("shard").applyInArrow(
        _repeated_entries, "key BIGINT, owner BIGINT"
    )


def _shard_batches(
    n_shards: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        offset = 0
        for keys in slices(batch["keys"]):
            owners = np.repeat(
                batch["owner"][offset : offset + len(keys)].to_numpy(),
                keys.value_lengths().to_numpy(),
            )
            offset += len(keys)
            yield _shard_entries(keys.flatten().to_numpy(), owners, n_shards)


def _shard_entries(
    keys: np.ndarray, owners: np.ndarray, n_shards: int
) -> pa.RecordBatch:
    """Partition entries by key. Salt keys duplicated in this batch and send an ownerless marker to their home shard."""
    is_shared = _is_repeated(keys)
    markers = np.unique(keys[is_shared])
    salt = np.bitwise_xor.reduce(keys) ^ owners.sum()
    shards = np.append(np.where(is_shared, keys ^ salt, keys), markers) % n_shards
    order = np.argsort(shards, kind="stable")
    shard_ids, starts = np.unique(shards[order], return_index=True)
    offsets = np.append(starts, len(order)).astype(np.int32)
    flat_columns = np.append(keys, markers), np.append(
        owners, np.full(len(markers), _NO_OWNER)
    )
    columns = [
        shard_ids,
        *(pa.ListArray.from_arrays(offsets, values[order]) for values in flat_columns),
    ]
    return pa.record_batch(columns, ["shard", "keys", "owners"])


def _repeated_entries(parcels: pa.Table) -> pa.Table:
    keys, owners = (
        parcels[name].combine_chunks().flatten().to_numpy()
        for name in ("keys", "owners")
    )
    shared_mask = _is_repeated(keys) & (owners != _NO_OWNER)
    return pa.table({"key": keys[shared_mask], "owner": owners[shared_mask]})


def _is_repeated(keys: np.ndarray) -> np.ndarray:
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse] > 1
