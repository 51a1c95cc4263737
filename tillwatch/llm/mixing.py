"""Mix sources according to target weights, using only native Spark expressions.

Each source's documents are concatenated in a seeded order and split into blocks of words. The source's target becomes
an exact quota of blocks, which a hypergeometric tree divides among the output shards. Each shard maps its range of
each quota to blocks through a permutation, so no block is sampled twice in an epoch, then randomizes their order.
Planning uses only ids and sizes; texts are shuffled only once the plan is complete.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.corpus import KEY, key_columns, salted_left_join
from tillwatch.llm.hypergeometric import split_quotas
from tillwatch.runtime import materialize
from tillwatch.schema import SEED

MAX_EPOCHS = 3
BLOCK_WORDS = 2048
SHARD_BLOCKS = 256
MAX_BROADCAST_SOURCES = 10_000
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# `origin` wraps the source in a struct to make it a null-safe join key.
_DOCUMENT_COLUMNS = [*KEY, "origin"]
_WORD_WITH_SPACING_PATTERN = rf"[\x20\x09-\x0D]*+{WORD_PATTERN}[\x20\x09-\x0D]*+"
# Nested buckets on the leading bits of a hash keep window partitions small, even for the largest source.
_BUCKET_BITS = (7, 14)
# Two primes; no block count below their product is a multiple of both.
_STRIDES = (15_485_863, 32_452_843)


class Mixture(NamedTuple):
    """The sampling plan for a data mixture.

    `sources` has (origin, kind, source_size, weight, target). `documents` has each document's key, `doc_id`, `origin`
    and `size`. `pieces` assigns document spans (`n_words` starting at `first_word`) to a `shard` and `epoch`;
    `turn` and `offset` give their order within the shard.
    """

    sources: DataFrame
    documents: DataFrame
    pieces: DataFrame


def cycling_weights(weights: Sequence[float]) -> Callable[[Column, Column], Column]:
    """Return a weight function that cycles through `weights` over the sources in code point order, nulls last."""
    return lambda _, rank: F.lit([float(weight) for weight in weights])[
        rank % len(weights)
    ]


def _integer_divide(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _rank_sources(source_sizes: DataFrame) -> DataFrame:
    """Add `kind`, each source's zero-based rank in code point order, nulls last.

    Each range partition is ranked independently. The partition counts, one row per shuffle partition, give the offsets.
    """
    by_name = F.col("origin.source").asc_nulls_last()
    partitioned = materialize(
        source_sizes.repartitionByRange(by_name).withColumn(
            "range", F.spark_partition_id()
        )
    )
    partition_offset = F.sum("count").over(Window.orderBy("range")) - F.col("count")
    offsets = (
        partitioned.groupBy("range")
        .count()
        .select("range", partition_offset.alias("before"))
    )
    rank = (
        F.col("before")
        + F.row_number().over(Window.partitionBy("range").orderBy(by_name))
        - 1
    )
    return partitioned.join(F.broadcast(offsets), "range").select(
        *source_sizes.columns, rank.alias("kind")
    )


def _allocate_targets(
    source_sizes: DataFrame,
    weight_of: Callable[[Column, Column], Column],
    share: float,
    max_epochs: float,
) -> DataFrame:
    """Allocate target word counts by weighted water-filling, capping each source at `max_epochs` times its size.

    Each iteration redistributes the excess from capped sources among the rest. The level only increases, so the loop
    ends when no further source reaches its cap, typically after a few iterations.
    """
    source_weight = F.greatest(
        weight_of(F.col("origin.source"), F.col("kind")).cast("double"), F.lit(0.0)
    )
    sources = materialize(
        _rank_sources(source_sizes).withColumn("weight", source_weight)
    )
    weight = F.col("weight")
    size = F.col("source_size")
    cap = size * float(max_epochs)

    def compute_next_level(level: float) -> float:
        is_capped = cap <= weight * level
        remaining_words = F.sum(size) * float(share) - F.sum(
            F.when(is_capped, size).otherwise(0)
        ) * float(max_epochs)
        return (
            sources.agg(
                F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight)))
            ).first()[0]
            or 0.0
        )

    level = 0.0
    while (next_level := compute_next_level(level)) > level:
        level = next_level
    return sources.withColumn("target", F.least(cap, weight * level))


def _join_sources(
    df: DataFrame, sources: DataFrame, join_key: str, salt_by: Column
) -> DataFrame:
    """Join each row to its source, using a broadcast join if the source count is small and a salted join otherwise."""
    if sources.count() <= MAX_BROADCAST_SOURCES:
        return df.join(F.broadcast(sources), join_key)
    return salted_left_join(df, sources, join_key, salt_by)


def _assign_document_offsets(documents: DataFrame, seed: int) -> DataFrame:
    """Add the `offset` of each document's first word within its source."""
    sort_hash = F.xxhash64(F.lit(seed), *KEY)
    buckets = {
        f"bucket_{bits}": F.shiftright(sort_hash, 64 - bits) for bits in _BUCKET_BITS
    }
    bucketed = documents.withColumns(buckets | {"ticket": sort_hash})
    return _with_offsets(bucketed, list(buckets), ["ticket", *KEY]).select(
        *_DOCUMENT_COLUMNS, "size", "offset"
    )


def _with_offsets(
    df: DataFrame, buckets: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Compute per-source prefix sums of `size` within the finest of the nested `buckets`, then add bucket offsets."""
    keys = ["origin", *buckets]
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    local_offset = F.sum("size").over(window) - F.col("size")
    if not buckets:
        return df.withColumn("offset", local_offset)
    bucket_offsets = _with_offsets(
        df.groupBy(keys).agg(F.sum("size").alias("size")), buckets[:-1], buckets[-1:]
    )
    return df.join(bucket_offsets.drop("size"), keys).withColumn(
        "offset", F.col("offset") + local_offset
    )


def _sample_blocks(
    quotas: DataFrame, depth: int, block_words: int, seed: int
) -> DataFrame:
    """Return one row per sampled block; `ends` is the word offset in the source where the sampled span ends."""
    draw, epoch, step, n_full = (
        F.col(name) for name in ("draw", "epoch", "step", "n_full")
    )
    stride = F.when(n_full % _STRIDES[0] != 0, _STRIDES[0]).otherwise(_STRIDES[1])
    permuted = (
        step * stride + F.pmod(F.xxhash64(F.lit(seed), "kind", epoch), n_full)
    ) % n_full
    remaining_words = F.col("words") - epoch * F.col("source_size") - step * block_words
    return (
        _join_sources(split_quotas(quotas, depth, seed), quotas, "kind", F.col("shard"))
        .withColumn(
            "draw", F.explode(F.sequence("first", F.col("first") + F.col("count") - 1))
        )
        .withColumns(
            {
                "epoch": _integer_divide(draw, F.col("n_blocks")),
                "step": draw % F.col("n_blocks"),
            }
        )
        # A source's trailing partial block is sampled last in each epoch, so only the final sample needs truncating.
        .withColumn("block", F.when(step < n_full, permuted).otherwise(step))
        .select(
            "origin",
            "block",
            "shard",
            "epoch",
            F.xxhash64(F.lit(seed), "kind", draw).alias("turn"),
            (
                F.col("block") * block_words
                + F.least(remaining_words, F.lit(block_words))
            ).alias("ends"),
        )
    )


def plan_mixture(
    docs: DataFrame,
    weight_of: Callable[[Column, Column], Column],
    share: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    block_words: int = BLOCK_WORDS,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = SEED,
) -> Mixture:
    """Plan a mixture of `share` times the word count of `docs` (doc_id, text, source).

    Shards hold up to `shard_blocks` blocks. `weight_of(source, rank)` returns a source's weight; null or negative
    weights count as 0. Each target is capped at `max_epochs` times the source size, and the excess is redistributed
    by weight. Each source contributes its target, rounded to the nearest word.

    A null source is treated as its own source. Texts that are null or have no words have size 0 and are never sampled.
    Rows are deduplicated on id, text and source, and a very long document spans multiple blocks. Other columns are
    ignored, and empty input produces an empty mixture. There is no limit on the number of sources.
    """
    size = (
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0))
        .cast("long")
        .alias("size")
    )
    documents = materialize(
        docs.select(
            *key_columns(), F.struct("source").alias("origin"), "doc_id", size
        ).distinct()
    )
    source_sizes = documents.groupBy("origin").agg(F.sum("size").alias("source_size"))
    sources = _allocate_targets(source_sizes, weight_of, share, max_epochs)

    source_size = F.col("source_size")
    words = F.col("words")
    divisor = F.greatest(source_size, F.lit(1))
    n_blocks = _integer_divide(source_size + block_words - 1, block_words)
    quota = _integer_divide(words, divisor) * n_blocks + _integer_divide(
        words % divisor + block_words - 1, block_words
    )
    quotas = sources.withColumn("words", F.round("target").cast("long")).withColumns(
        {
            "n_full": _integer_divide(source_size, block_words),
            "n_blocks": n_blocks,
            "quota": quota,
        }
    )
    n_shards = math.ceil((quotas.agg(F.sum("quota")).first()[0] or 1) / shard_blocks)
    sampled_blocks = materialize(
        _sample_blocks(quotas, (n_shards - 1).bit_length(), block_words, seed)
    )

    offset = F.col("offset")
    stop = F.col("offset") + F.col("size")
    span_start = F.greatest(offset, F.col("block") * block_words)
    pieces = (
        _assign_document_offsets(documents.filter(F.col("size") > 0), seed)
        .withColumn(
            "block",
            F.explode(
                F.sequence(
                    _integer_divide(offset, block_words),
                    _integer_divide(stop - 1, block_words),
                )
            ),
        )
        .join(sampled_blocks.hint("merge"), ["origin", "block"])
        .withColumns(
            {
                "first_word": span_start - offset,
                "n_words": F.least(stop, "ends") - span_start,
            }
        )
        .filter(F.col("n_words") > 0)
        .select(
            *_DOCUMENT_COLUMNS,
            "shard",
            "turn",
            "offset",
            "epoch",
            "first_word",
            "n_words",
        )
    )
    return Mixture(sources, documents, pieces)


def count_sampled_words(mixture: Mixture) -> DataFrame:
    """Return (doc_id, size, source_size, target, taken, source) for each document.

    `taken` is the number of words sampled from the document, including repeats.
    """
    sampled_counts = mixture.pieces.groupBy(_DOCUMENT_COLUMNS).agg(
        F.sum("n_words").alias("taken")
    )
    return (
        _join_sources(mixture.documents, mixture.sources, "origin", F.struct(*KEY))
        .join(sampled_counts, _DOCUMENT_COLUMNS, "left")
        .fillna(0, ["taken"])
        .select("doc_id", "size", "source_size", "target", "taken", "origin.source")
    )


def materialize_mixture(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """Build the mixture as (shard, position, doc_id, source, epoch, first_word, n_words, text), ordered within shards.

    Each row is the span of a document inside a sampled block, with whitespace preserved. Most documents are not split.
    """
    texts = docs.select(
        *key_columns(), F.struct("source").alias("origin"), "doc_id", "text"
    )
    spans_by_doc = mixture.pieces.groupBy(_DOCUMENT_COLUMNS).agg(
        F.collect_list(
            F.struct("shard", "turn", "offset", "epoch", "first_word", "n_words")
        ).alias("pieces")
    )
    span_words = F.slice(
        "words", (F.col("first_word") + 1).cast("int"), F.col("n_words").cast("int")
    )
    position = (
        F.row_number().over(Window.partitionBy("shard").orderBy("turn", "offset", *KEY))
        - 1
    )
    return (
        texts.repartition(*_DOCUMENT_COLUMNS)
        .dropDuplicates(_DOCUMENT_COLUMNS)
        .join(spans_by_doc.hint("merge"), _DOCUMENT_COLUMNS)
        .withColumn(
            "words", F.regexp_extract_all("text", F.lit(_WORD_WITH_SPACING_PATTERN), 0)
        )
        .select(*KEY, "doc_id", "origin.source", "words", F.inline("pieces"))
        .withColumn("text", F.array_join(span_words, ""))
        .select(
            "shard",
            position.alias("position"),
            "doc_id",
            "source",
            "epoch",
            "first_word",
            "n_words",
            "text",
        )
    )
