"""Packs fixed-width records into binary rows, each addressed to one shard.

A corpus has about a third as many distinct bigrams as tokens. With one row per bigram, every
shuffle would be several times the size of the text. Instead, a task packs all its records for a
shard into one *block*. Blocks are slices of a single buffer, so they add no Python overhead.

Keys are hashes, range-partitioned into shards. Tasks send each key once, so there are no hot keys.
"""

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotveil.llm.arrays import (
    changes,
    counts_to_offsets,
    pack_bytes,
    find_runs,
    unpack_bytes,
)
from plotveil.llm.memory import release_unused_memory
from plotveil.operators.joins import union_all

BLOCK_SCHEMA = "kind string, shard long, sender long, records binary"


def build_records(dtype: np.dtype, *columns: np.ndarray | float) -> np.ndarray:
    """Build a structured array from columns. The first must be an array; others are broadcast."""
    records = np.empty(len(columns[0]), dtype)
    for name, column in zip(dtype.names, columns, strict=True):
        records[name] = column
    return records


def sum_by_index(indices: np.ndarray, values: np.ndarray, n: int) -> np.ndarray:
    """Sum the integer values for each index below `n`. Sums are exact up to 2**53."""
    return np.bincount(indices, values, n).astype(np.int64)


def _blocks(
    kind: str,
    records: np.ndarray,
    sizes: Sequence[int],
    shard_ids: Sequence[int],
    sender: int,
) -> pa.RecordBatch:
    data = np.ascontiguousarray(records).view(np.uint8)
    return pa.record_batch(
        {
            "kind": pa.repeat(kind, len(sizes)),
            "shard": np.asarray(shard_ids, np.int64),
            "sender": np.full(len(sizes), sender),
            "records": pack_bytes(data, counts_to_offsets(sizes) * records.itemsize),
        }
    )


def partition_records(
    kind: str, records: np.ndarray, keys: np.ndarray, n_shards: int, sender: int = 0
) -> pa.RecordBatch:
    """Partition records by key into one block per destination shard."""
    shard_ids = (((keys >> 32) * np.uint64(n_shards)) >> 32).astype(
        np.min_scalar_type(n_shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    starts, sizes = find_runs(changes(shard_ids[order]))
    return _blocks(kind, records.take(order), sizes, shard_ids[order[starts]], sender)


class Shard:
    """The blocks received by one shard, read in sender order."""

    def __init__(self, blocks: pa.Table):
        self.number = blocks["shard"][0].as_py()
        self._blocks = blocks.combine_chunks()

    def _of_kind(self, kind: str) -> pa.Table:
        indices = np.flatnonzero(pc.equal(self._blocks["kind"], kind))
        return self._blocks.take(
            indices[np.argsort(self._blocks["sender"].to_numpy()[indices])]
        )

    def records(self, kind: str, dtype: np.dtype) -> np.ndarray:
        """Return all records of a kind. Responses to sorted keys come back in key order."""
        data, _ = unpack_bytes(self._of_kind(kind)["records"].combine_chunks())
        return np.frombuffer(data, dtype)

    def keep(self, kind: str, records: np.ndarray) -> pa.RecordBatch:
        """Pack records into a block addressed to this shard."""
        return _blocks(kind, records, [len(records)], [self.number], self.number)

    def report(self, kind: str, *partial_sums: float) -> pa.RecordBatch:
        """Pack this shard's partial sums into a block for `sum_reports`."""
        text = " ".join(f"{value:.18f}" for value in partial_sums)
        return self.keep(kind, np.frombuffer(text.encode(), np.uint8))

    def answer(
        self,
        request_kind: str,
        dtype: np.dtype,
        response_kind: str,
        responses: np.ndarray,
    ) -> pa.RecordBatch:
        """Route one response back to the sender of each of `records(request_kind, dtype)`."""
        blocks = self._of_kind(request_kind)
        sizes = pc.binary_length(blocks["records"]).to_numpy() // dtype.itemsize
        return _blocks(
            response_kind, responses, sizes, blocks["sender"].to_numpy(), self.number
        )


def sum_reports(reports: DataFrame, n: int) -> list[float]:
    """Sum each of the `n` values across reports, as decimals so that order doesn't matter."""
    values = F.split(F.col("records").cast("string"), " ").cast(
        "array<decimal(38, 18)>"
    )
    sums = reports.select(F.posexplode(values)).groupBy("pos").agg(F.sum("col"))
    totals = dict(sums.coalesce(1).collect())
    return [float(totals.get(pos, 0)) for pos in range(n)]


def map_shards(
    step: Callable[[Shard], Iterable[pa.RecordBatch]],
    *inputs: DataFrame,
    apart_by: Sequence[str] = (),
) -> DataFrame:
    """Group blocks by shard and any `apart_by` columns, and apply `step` to each group."""

    def apply_step(blocks: pa.Table) -> pa.Table:
        result = pa.Table.from_batches(step(Shard(blocks)))
        release_unused_memory()
        return result

    return (
        union_all(inputs)
        .groupBy("shard", *apart_by)
        .applyInArrow(apply_step, BLOCK_SCHEMA)
    )
