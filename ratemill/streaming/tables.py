"""Parquet sources and sinks for Structured Streaming."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from ratemill.functions.arrays import create_local_df
from ratemill.functions.sql import quote
from ratemill.operators.relational import union_all
from ratemill.sources import files

MERGE_FAN_IN = 8


def read_stream(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet table as a stream, from either a single file or a directory that receives new files."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source accepts a single file only if its path is a glob pattern.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def start(
    writer: DataStreamWriter, checkpoint_path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start or resume a query. Without ``trigger_interval``, it stops after processing all available data."""
    triggered_writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    return triggered_writer.option("checkpointLocation", checkpoint_path).start()


class UpsertTable:
    """A merge-on-read Parquet table: micro-batches write their changed rows, and reads return the latest row per key.

    Writes are idempotent: a batch replayed after a restart overwrites its own directories, so no rows are lost or
    duplicated. Every eight batches are compacted into one segment, every eight segments into a larger one, and so
    on, so a read opens a logarithmic number of directories. Directories superseded by compaction are no longer
    needed once the stream commits the compacting batch; the table's owner is responsible for cleaning them up.
    """

    def __init__(self, path: str, schema: StructType, key: Sequence[str]):
        self._path = path
        self._schema = schema
        self._key = list(key)

    def _segment(self, first: int, last: int) -> str:
        return (
            f"{self._path}/batch={last}"
            if first == last
            else f"{self._path}/merged={first}-{last}"
        )

    def upsert(self, changes_df: DataFrame, batch: int) -> None:
        changes_df.write.mode("overwrite").parquet(self._segment(batch, batch))
        if (first := batch + 1 - _segment_sizes(batch)[0]) < batch:
            compacted_df = self._latest(
                changes_df.sparkSession, first, batch, skip=self._segment(first, batch)
            )
            compacted_df.sortWithinPartitions(*self._key).write.mode(
                "overwrite"
            ).parquet(self._segment(first, batch))

    def changes(self, spark: SparkSession, batch: int) -> DataFrame:
        """Read the rows written by the given batch."""
        return spark.read.schema(self._schema).parquet(self._segment(batch, batch))

    def read(self, spark: SparkSession, batch: int | None = None) -> DataFrame:
        """Read a snapshot of the table as of the given batch, defaulting to the latest stored batch."""
        if batch is None:
            success_markers = files.glob_paths(spark, f"{self._path}/*/_SUCCESS")
            batch = max(
                (
                    int(re.search(r"(\d+)/_SUCCESS$", path)[1])
                    for path in success_markers
                ),
                default=-1,
            )
        return self._latest(spark, 0, batch)

    def _latest(
        self, spark: SparkSession, first: int, last: int, skip: str | None = None
    ) -> DataFrame:
        segment_dfs = []
        while last >= first:
            paths_by_size = {
                size: self._segment(last + 1 - size, last)
                for size in _segment_sizes(last)
            }
            candidate_sizes = (
                size for size, path in paths_by_size.items() if path != skip
            )
            size = next(
                (
                    size
                    for size in candidate_sizes
                    if files.exists(spark, f"{paths_by_size[size]}/_SUCCESS")
                ),
                1,
            )
            segment_dfs.append(
                spark.read.schema(self._schema)
                .parquet(paths_by_size[size])
                .withColumn("_batch", lit(last))
            )
            last -= size
        if len(segment_dfs) < 2:
            return (
                segment_dfs[0].drop("_batch")
                if segment_dfs
                else create_local_df(spark, [], self._schema.toNullable().toDDL())
            )
        value_cols = ", ".join(
            quote(name) for name in self._schema.names if name not in self._key
        )
        latest_df = (
            union_all(segment_dfs)
            .groupBy(*self._key)
            .agg(expr(f"max_by(struct({value_cols}), _batch) AS newest"))
        )
        return latest_df.select(*self._key, "newest.*")


def _segment_sizes(last: int) -> list[int]:
    """Return the possible sizes, in batches, of a segment ending at batch ``last``, in descending order."""
    sizes = [1]
    while (last + 1) % (sizes[0] * MERGE_FAN_IN) == 0:
        sizes.insert(0, sizes[0] * MERGE_FAN_IN)
    return sizes
