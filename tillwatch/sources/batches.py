"""Parquet tables that are appended to in numbered batches.

Each batch has its own `batch=N` partition and is committed by a marker file written after its data. Writes are
idempotent: rewriting a batch overwrites its partition, so an interrupted job can safely be rerun.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillwatch.schema import LONG, layout
from tillwatch.sources import files
from tillwatch.sources.tables import create_summary_df, write_table

_COMPLETE = "_COMPLETE"


@dataclass(frozen=True)
class BatchTable:
    """A Parquet table partitioned by batch ID."""

    spark: SparkSession
    path: str
    schema: StructType

    def write(self, rows: DataFrame, batch: int) -> None:
        """Overwrite one batch with `rows` and commit it. Missing columns are filled with nulls."""
        write_table(rows.to(self.schema), self._folder(batch))
        files.write_metadata(
            self.spark, f"{self._folder(batch)}/{_COMPLETE}", {"batch": batch}
        )

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        markers = files.glob_paths(self.spark, f"{self._folder('*')}/{_COMPLETE}")
        return sorted(int(re.findall(r"batch=(\d+)", marker)[-1]) for marker in markers)

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all committed batches by default."""
        return self.read_numbered(
            self.batches() if batch_ids is None else batch_ids
        ).drop("batch")

    def read_numbered(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the `batch` partition column."""
        schema = layout(self.schema, batch=LONG)
        if not batch_ids:
            return create_summary_df(self.spark, [], schema)
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*map(self._folder, batch_ids)).to(schema)

    def stream(self) -> DataFrame:
        """Read the table as a stream whose first micro-batch contains all existing rows."""
        return self.spark.readStream.schema(self.schema).parquet(self._folder("*"))

    def _folder(self, batch: int | str) -> str:
        return f"{self.path}/batch={batch}"
