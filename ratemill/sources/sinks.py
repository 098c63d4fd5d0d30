"""Writers for tables, submissions and reports."""

import json
import logging
from collections.abc import Sequence
from functools import partial

from pyspark.ml import Transformer
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from ratemill.cluster import run_concurrently, make_unique_path
from ratemill.functions.sql import quote
from ratemill.operators.relational import collect_summary, anti_join
from ratemill.sources import files

log = logging.getLogger("ratemill")

# Standard CSV: escape quotes by doubling them, preserve whitespace, and write timestamps with microsecond precision.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_csv(df: DataFrame, path: str, separator: str = ",") -> None:
    """Write a DataFrame to a new directory of CSV files, each with a header."""
    df.write.options(**CSV_OPTIONS, sep=separator).csv(path)


def as_submission(
    predictions_df: DataFrame,
    label_header: str,
    id_col: str = "id",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the ID and predicted label in submission format, plus any ``keep`` columns."""
    return predictions_df.selectExpr(
        f"{quote(id_col)} AS ID", f"predicted AS {quote(label_header)}", *keep
    )


def write_predictions(
    model: Transformer, df: DataFrame, path: str, label_header: str, id_col: str = "id"
) -> None:
    """Score a DataFrame and write the predictions to a new directory in submission format."""
    write_csv(as_submission(model.transform(df), label_header, id_col), path)


class Outputs:
    """Writer for a job's named outputs, each stored in its own subdirectory.

    A rerun into the same directory overwrites only the outputs that it writes again.
    If ``output_dir`` is omitted, the run uses a unique path under the cluster's shared directory.
    """

    def __init__(
        self, spark: SparkSession, job_name: str, output_dir: str | None = None
    ):
        self._spark = spark
        self.job = job_name
        self.folder = output_dir or make_unique_path(spark, job_name)

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def has(self, name: str) -> bool:
        """Return whether the named output already has data files."""
        return files.exists(self._spark, f"{self.path(name)}/part-*")

    @staticmethod
    def _replacing(df: DataFrame, partition_by: Sequence[str]) -> DataFrameWriter:
        if not partition_by:
            return df.write.mode("overwrite")
        # Rebalance so that a small partition is written as one file while a large one is still split.
        writer = df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)
        return writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")

    def csv(
        self,
        name: str,
        df: DataFrame,
        separator: str = ",",
        partition_by: Sequence[str] = (),
    ) -> None:
        """Write a CSV output. With ``partition_by``, overwrite only the partitions present in ``df``."""
        self._replacing(df, partition_by).options(**CSV_OPTIONS, sep=separator).csv(
            self.path(name)
        )

    def parquet(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> None:
        self._replacing(df, partition_by).parquet(self.path(name))

    def append_new(self, name: str, df: DataFrame, key_cols: Sequence[str]) -> None:
        """Append the rows whose key is not already in the Parquet table."""
        if self.has(name):
            df = anti_join(
                df,
                self._spark.read.schema(df.schema).parquet(self.path(name)),
                key_cols,
            )
        df.write.mode("append").parquet(self.path(name))

    def report(self, **sections: object) -> None:
        """Write and log ``report.json``. DataFrame sections are collected to the driver, so they must be small."""
        summary_dfs = {
            name: section
            for name, section in sections.items()
            if isinstance(section, DataFrame)
        }
        collected_rows = run_concurrently(
            self._spark, *(partial(collect_summary, df) for df in summary_dfs.values())
        )
        sections |= {
            name: [row.asDict(recursive=True) for row in rows]
            for name, rows in zip(summary_dfs, collected_rows)
        }
        report_json = json.dumps(sections, indent=1, ensure_ascii=False, default=str)
        files.write_bytes(self._spark, self.path("report.json"), report_json.encode())
        log.info("%s wrote to %s: %s", self.job, self.folder, report_json)
