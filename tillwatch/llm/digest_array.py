"""A read-only map from string keys to rows, stored as sorted 64-bit digests in memory-mapped files.

Spark sorts the entries by the XXH64 hash of their key and writes them to shared storage in segments. Executors
fetch and memory-map the segments, so all workers on a host share one copy in the page cache, and a lookup reads
only the pages that its binary search touches.
"""

from collections.abc import Iterator, Sequence
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.arrays import concat_ranges
from tillwatch.runtime import new_temp_path
from tillwatch.sources.files import glob_paths

MAX_KEY_BYTES = 8 << 30

_SEGMENT_BYTES = 32 << 20
_ENTRY_OVERHEAD = 32
_SPARK_HASH_SEED = 42


class DigestArray(NamedTuple):
    """Handle to a published array, holding the segment file names that executors resolve through `SparkFiles`."""

    segments: Sequence[str]

    def find(self, keys: Sequence[str]) -> Iterator[tuple[int, dict]]:
        """Yield (index in `keys`, stored row) for each key that is present. Call this from within a Spark task."""
        digests = np.fromiter(
            map(
                xxhash.xxh64_intdigest, map(str.encode, keys), repeat(_SPARK_HASH_SEED)
            ),
            np.uint64,
        )
        key_array = pa.array(keys, pa.string())
        for name in self.segments:
            with pa.memory_map(SparkFiles.get(name)) as source:
                if source.size():
                    yield from probe(
                        pa.ipc.open_stream(source).read_next_batch(),
                        digests.view(np.int64),
                        key_array,
                    )


def probe(
    segment: pa.RecordBatch, digests: np.ndarray, keys: pa.Array
) -> Iterator[tuple[int, dict]]:
    """Look up `digests` with a vectorized binary search, then compare full keys to rule out hash collisions."""
    segment_digests = segment["digest"].to_numpy()
    starts = np.searchsorted(segment_digests, digests, "left")
    counts = np.searchsorted(segment_digests, digests, "right") - starts
    query_idx = np.repeat(np.arange(len(digests)), counts)
    candidates = segment.take(concat_ranges(starts, counts))
    is_match = pc.equal(candidates["key"], keys.take(query_idx)).to_numpy(
        zero_copy_only=False
    )
    return zip(
        query_idx[is_match].tolist(),
        candidates.filter(is_match).to_pylist(),
        strict=True,
    )


def _serialize_segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if partition_batches := list(batches):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, partition_batches[0].schema) as writer:
            writer.write_batch(pa.concat_batches(partition_batches))
        yield pa.record_batch({"segment": [sink.getvalue().to_pybytes()]})


def publish(entries: DataFrame, max_key_bytes: int = MAX_KEY_BYTES) -> DigestArray:
    """Build a `DigestArray` from `entries` and distribute it to the current session's executors.

    `entries` must have a unique string `key` column and may have any other columns. The array is copied to every
    executor's disk, so a `ValueError` is raised if the keys plus per-entry overhead exceed `max_key_bytes`.
    """
    spark = entries.sparkSession
    key_bytes = entries.agg(F.sum(F.octet_length("key") + _ENTRY_OVERHEAD)).first()[0]
    if key_bytes is None:
        return DigestArray([])
    if key_bytes > max_key_bytes:
        raise ValueError(
            f"the keys take {key_bytes} bytes, more than the {max_key_bytes} allowed"
        )
    output_dir = new_temp_path(spark, "digests")
    (
        entries.withColumn("digest", F.xxhash64("key"))
        .repartitionByRange(1 + key_bytes // _SEGMENT_BYTES, "digest")
        .sortWithinPartitions("digest")
        .mapInArrow(_serialize_segment, "segment binary")
        # The text writer outputs the bytes unchanged, and Arrow ignores the trailing newline.
        .select(F.col("segment").cast("string"))
        .write.text(output_dir, compression="none")
    )
    paths = glob_paths(spark, f"{output_dir}/part-*")
    for path in paths:
        spark.sparkContext.addFile(path)
    return DigestArray([path.rpartition("/")[2] for path in paths])
