"""Checkpointing for derived tables that are much smaller than the source corpus."""

from pyspark.sql import DataFrame

from ratemill.cluster import materialize

ROWS_PER_TASK = 1 << 16


def checkpoint_and_coalesce(df: DataFrame) -> DataFrame:
    """Checkpoint a table of small rows and coalesce it based on its row count and the default parallelism.

    Otherwise downstream stages would inherit the corpus's N partitions and produce N squared shuffle blocks.
    """
    saved_df = materialize(df)
    return saved_df.coalesce(
        max(
            df.sparkSession.sparkContext.defaultParallelism,
            saved_df.count() // ROWS_PER_TASK,
        )
    )
