"""Map-side deduplication of a stream before it is shuffled by key.

Streaming `dropDuplicates` has no partial aggregation step: all rows for a key go to the task that holds its state.
After `deduplicate_within_batches`, that task receives at most one row per key from each input Arrow batch.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_table(
    table: pa.Table, keys: Sequence[str], order_by: str | None = None
) -> pa.Table:
    """Keep the row with the lowest `order_by` (nulls first) per key, or any row if unset. Null keys compare equal."""
    if order_by:
        table = table.sort_by(order_by, null_placement="at_start")
    indexed_keys = table.select(keys).append_column(
        "_place", pa.array(np.arange(len(table)))
    )
    return table.take(
        indexed_keys.group_by(keys, use_threads=False).aggregate([("_place", "min")])[
            "_place_min"
        ]
    )


def deduplicate_within_batches(
    df: DataFrame, keys: Sequence[str], order_by: str | None = None
) -> DataFrame:
    """Apply `deduplicate_table` to each Arrow batch. This requires no shuffle or state."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from deduplicate_table(pa.table(batch), keys, order_by).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema.toNullable())
