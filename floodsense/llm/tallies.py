"""Exact counts of many hashes, and sets of hashes that every task can look up."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def packed(values: np.ndarray) -> bytes:
    """Ascending numbers as the bytes of their steps, the highest first, which are mostly zero and compress well."""
    return np.diff(values, prepend=np.uint64(0)).astype(">u8").view(np.uint8).reshape(-1, 8).T.tobytes()


def unpacked(data: bytes) -> np.ndarray:
    steps = np.frombuffer(data, np.uint8).reshape(8, -1).T.copy().view(">u8").reshape(-1)
    return np.cumsum(steps.astype(np.uint64))


class BitTable:
    """A set of hashes as a table of 2**26 bits (8 MB), whatever their number.

    Hashes can share a bit, so it may also claim to have others: the more hashes, the more of them.
    """

    BITS, PART = 26, 19

    def __init__(self, table: np.ndarray):
        self.table = table

    @classmethod
    def of(cls, hashes: DataFrame) -> BitTable:
        """hashes has a column hash.  Each part of the table is made by one task."""
        def fill(part: pa.Table) -> pa.Table:
            bits = np.zeros(1 << cls.PART, bool)
            bits[part["hash"].to_numpy()] = True
            return pa.table({"part": part["part"][:1], "bits": pa.array([np.packbits(bits, bitorder="little").tobytes()])})

        bit = F.col("hash").bitwiseAND(F.lit((1 << cls.BITS) - 1))
        placed = hashes.select(bit.alias("bit")).distinct().select(
            F.shiftright("bit", cls.PART).alias("part"), F.col("bit").bitwiseAND(F.lit((1 << cls.PART) - 1)).alias("hash")
        )
        table = np.zeros((1 << cls.BITS - cls.PART, 1 << cls.PART - 3), np.uint8)
        for row in placed.groupBy("part").applyInArrow(fill, "part long, bits binary").collect():
            table[row["part"]] = np.frombuffer(row["bits"], np.uint8)
        return cls(table.reshape(-1))

    def __or__(self, other: BitTable) -> BitTable:
        return BitTable(self.table | other.table)

    def has(self, value: np.ndarray) -> np.ndarray:
        at = value & np.uint64((1 << self.BITS) - 1)
        return (self.table[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1

    def has_keys(self, keys: pa.Array) -> np.ndarray:
        """has for a column of integers; a null is not in the table."""
        known = self.has(keys.cast(pa.int64()).fill_null(0).to_numpy(zero_copy_only=False).view(np.uint64))
        return known & keys.is_valid().to_numpy(zero_copy_only=False)


def with_keys(rows: DataFrame, key: str, table: BitTable, inside: bool = True) -> DataFrame:
    """The rows whose key the table has, or those whose key it has not or that lack one."""
    at = rows.columns.index(key)

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(table.has_keys(batch.column(at)) == inside))

    return rows.mapInArrow(choose, rows.schema)


def tally(
    source: DataFrame, values: Callable[[pa.RecordBatch], Iterator[tuple[int, np.ndarray]]], least: int, known: BitTable | None = None
) -> DataFrame:
    """(kind, hash, f, known) of the hashes that values gives least times or more over all batches of source.

    values yields pairs of a kind and an array of hashes.  A task adds up its own first
    and sends them packed, so a frequent hash is no burden.  known tells whether the
    hash is in that table.
    """
    buckets = 4 * int(source.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    low = np.array([(i << 64) // buckets for i in range(buckets)], np.uint64)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for kind, found in values(batch):
                value, times = np.unique(found, return_counts=True)
                at = [0, *np.searchsorted(value, low[1:]), len(value)]
                used = [b for b in range(buckets) if at[b] < at[b + 1]]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([kind] * len(used), pa.int32()), pa.array(used, pa.int32()),
                        pa.array([packed(value[at[b] : at[b + 1]] - low[b]) for b in used], pa.binary()),
                        pa.array([times[at[b] : at[b + 1]].astype("<u4").tobytes() for b in used], pa.binary()),
                    ],
                    ["kind", "bucket", "hashes", "times"],
                )

    def add(group: pa.Table) -> pa.Table:
        value = np.concatenate([unpacked(part) for part in group["hashes"].to_pylist()]) + low[group["bucket"][0].as_py()]
        times = np.frombuffer(b"".join(group["times"].to_pylist()), "<u4")
        order = np.argsort(value)
        value, times = value[order], times[order].astype(np.int64)
        first = np.flatnonzero(np.append(True, value[1:] != value[:-1]))
        f = np.add.reduceat(times, first)
        value, f = value[first][f >= least], f[f >= least]
        found = known.has(value) if known else np.zeros(len(value), bool)
        return pa.table({"kind": pa.array([group["kind"][0].as_py()] * len(f), pa.int32()), "hash": value.view(np.int64), "f": f, "known": found})

    sent = source.mapInArrow(send, "kind int, bucket int, hashes binary, times binary")
    return sent.groupBy("kind", "bucket").applyInArrow(add, "kind int, hash long, f long, known boolean")
