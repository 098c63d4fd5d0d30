"""Aggregation of matrix-valued statistics, such as gradients and histograms, over a point table.

Each task computes per-block statistics and merges them locally. Spark combines the partial results with
``treeAggregate``, so the driver collects only the totals, whose size is independent of the row count.
"""

import math
import pickle
from collections.abc import Callable, Hashable, Iterable, Iterator
from itertools import chain
from types import SimpleNamespace
from typing import Any, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StructType

from ratemill.cluster import materialize, ship_package
from ratemill.functions.arrays import group_indices_by_key, to_matrix
from ratemill.operators.points import filter_variants

# The treeAggregate depth is set so each merge task, or the final collect, receives about this many partial results.
FAN_IN = 8
PAYLOAD = StructType().add("payload", BinaryType())


class Block(SimpleNamespace):
    """Up to one Arrow batch of rows from a single ``variant``. Every other column is an array attribute."""


type Measure = Callable[[Block], Iterable[tuple[Hashable, Any]]]
type Merge = Callable[[Any, Any], Any]


def add(left, right):
    """Add two numbers, arrays or tuples of them element-wise."""
    return tuple(map(add, left, right)) if isinstance(left, tuple) else left + right


def split_by_variant(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split each batch by variant so that all vectors in an output batch have the same length."""
    for batch in batches:
        for variant, indices in group_indices_by_key(batch["variant"].to_numpy()):
            is_contiguous = indices[-1] - indices[0] + 1 == len(indices)
            yield variant, (
                batch.slice(indices[0], len(indices))
                if is_contiguous
                else batch.take(indices)
            )


def _to_array(column: pa.Array) -> np.ndarray:
    return (
        to_matrix(column)
        if pa.types.is_list(column.type)
        else column.to_numpy(zero_copy_only=False)
    )


def _iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[Block]:
    for variant, batch in split_by_variant(batches):
        yield Block(
            **{name: _to_array(batch[name]) for name in batch.schema.names}
            | {"variant": variant}
        )


def _serialize(value: object) -> pa.RecordBatch:
    return pa.record_batch({"payload": [pickle.dumps(value, pickle.HIGHEST_PROTOCOL)]})


def _serialize_block(block: Block) -> pa.RecordBatch:
    return _serialize(block).append_column(
        "variant", pa.array([block.variant], pa.int64())
    )


def _deserialize(batches: Iterable[pa.RecordBatch]) -> Iterator:
    return (
        pickle.loads(payload.as_buffer())
        for batch in batches
        for payload in batch["payload"]
    )


def _merged(items: Iterable[tuple[Hashable, Any]], merge_fn: Merge) -> dict:
    totals: dict = {}
    for key, value in items:
        totals[key] = merge_fn(totals[key], value) if key in totals else value
    return totals


def _aggregate_blocks(
    blocks: Iterable[Block], map_fn: Measure, merge_fn: Merge
) -> dict:
    return _merged(chain.from_iterable(map(map_fn, blocks)), merge_fn)


def _unpacked(packed: DataFrame) -> RDD:
    return packed.rdd.map(lambda row: pickle.loads(row.payload))


def _tree_aggregate(partials: RDD, merge_fn: Merge) -> dict:
    def combine(left: dict, right: dict) -> dict:
        return _merged(chain(left.items(), right.items()), merge_fn)

    depth = math.ceil(math.log(max(partials.getNumPartitions(), 2), FAN_IN))
    return partials.treeAggregate({}, combine, combine, depth)


def aggregate_points(points: DataFrame, map_fn: Measure, merge_fn: Merge = add) -> dict:
    """Apply ``map_fn`` to each block and reduce the resulting ``(key, statistic)`` pairs by key."""
    ship_package(points.sparkSession)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield _serialize(_aggregate_blocks(_iter_blocks(batches), map_fn, merge_fn))

    return _tree_aggregate(
        _unpacked(points.mapInArrow(aggregate_partition, PAYLOAD)), merge_fn
    )


class BlockTable:
    """A point table that is serialized into blocks once, then checkpointed and cached for repeated aggregation.

    Use it as a context manager to unpersist the cache on exit. After executor loss, missing blocks
    are reloaded from the checkpoint.
    """

    def __init__(
        self,
        points: DataFrame,
        preprocess: Callable[[Block], Block] = lambda block: block,
    ):
        ship_package(points.sparkSession)
        self._store(points, _iter_blocks, preprocess)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._packed.unpersist()

    def _store(
        self,
        source: DataFrame,
        read_blocks: Callable,
        transform: Callable[[Block], Block | None],
    ) -> None:
        def serialize_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _serialize_block(block)
                for block in map(transform, read_blocks(batches))
                if block is not None
            )

        self._packed = materialize(
            source.mapInArrow(serialize_partition, "payload binary, variant bigint")
        ).persist()
        self._selection: tuple[set[int], DataFrame] = set(), self._packed

    def _holding(self, variants: set[int]) -> DataFrame:
        """Return the blocks for at least the given variants.

        To avoid query planning overhead, reuse the previous filter while most of its variants are still needed.
        """
        cached_variants, _ = self._selection
        if not variants <= cached_variants or 2 * len(variants) <= len(cached_variants):
            self._selection = variants, filter_variants(self._packed, variants)
        return self._selection[1]

    def total(
        self,
        map_fn: Measure,
        merge_fn: Merge = add,
        variants: Iterable[int] | None = None,
    ) -> dict:
        """Apply ``map_fn`` to each block and reduce the resulting ``(key, statistic)`` pairs by key.

        If ``map_fn`` only emits pairs for some ``variants``, pass them so the scan can skip other blocks.
        """
        packed = self._packed if variants is None else self._holding(set(variants))
        partials = _unpacked(packed).mapPartitions(
            lambda blocks: [_aggregate_blocks(blocks, map_fn, merge_fn)]
        )
        return _tree_aggregate(partials, merge_fn)

    def update(self, transform: Callable[[Block], Block | None]) -> None:
        """Replace each block with ``transform(block)``, dropping it if the result is ``None``."""
        previous_df = self._packed
        self._store(previous_df, _deserialize, transform)
        previous_df.unpersist()
