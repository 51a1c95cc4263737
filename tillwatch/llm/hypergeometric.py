"""Deterministic hypergeometric sampling as Spark expressions, and a sampling tree that splits quotas across shards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.corpus import let

# Tail cutoff: beyond this many standard deviations plus a fixed margin, probabilities are below double precision.
_REACH_DEVIATIONS, _REACH_UNITS = 9, 30
_LEVELS_PER_SHUFFLE = 4

CATEGORIES_PER_TREE = 64


def _gumbel(*seed_cols: Column) -> Column:
    uniform = (F.shiftrightunsigned(F.xxhash64(*seed_cols), 12) + 0.5) / float(1 << 52)
    return -F.log(-F.log(uniform))


def hypergeometric(
    population: Column, successes: Column, draws: Column, rng_key: Column
) -> Column:
    """Sample the number of successes among `draws` items drawn without replacement, seeded by `rng_key`.

    Uses the Gumbel-max trick: a single pass over the possible counts selects the one with the highest log-probability
    plus Gumbel noise. The sample is exact and requires only the ratios of consecutive probabilities.
    """
    mean = draws.cast("double") * successes / F.greatest(population, F.lit(1))
    tail_cutoff = _REACH_DEVIATIONS * F.sqrt(mean) + _REACH_UNITS
    min_count = F.greatest(
        F.lit(0), draws - (population - successes), F.floor(mean - tail_cutoff)
    )
    max_count = F.least(successes, draws, F.ceil(mean + tail_cutoff))

    def make_state(log_probability: Column, best: Column) -> Column:
        return F.struct(log_probability.alias("log_probability"), best.alias("best"))

    def update_state(acc: Column, count: Column) -> Column:
        ratio = (
            (successes - count)
            / (count + 1)
            * ((draws - count) / (population - successes - draws + count + 1))
        )
        candidate = F.struct(
            (acc["log_probability"] + _gumbel(rng_key, count)).alias("score"),
            count.alias("count"),
        )
        return make_state(
            acc["log_probability"] + F.log(ratio), F.greatest(acc["best"], candidate)
        )

    initial_state = make_state(
        F.lit(0.0), F.lit(None).cast("struct<score:double, count:long>")
    )
    return F.aggregate(F.sequence(min_count, max_count), initial_state, update_state)[
        "best"
    ]["count"]


def multivariate_hypergeometric(
    counts: Column, population: Column, draws: Column, rng_key: Column
) -> Column:
    """Sample per-category counts for `draws` items from a `population` whose category sizes are `counts`."""

    def make_state(
        remaining_items: Column, remaining_draws: Column, samples: Column
    ) -> Column:
        return F.struct(
            remaining_items.alias("left"),
            remaining_draws.alias("wanted"),
            samples.alias("taken"),
        )

    def sample_category(acc: Column, count: Column) -> Column:
        return let(
            hypergeometric(
                acc["left"],
                count,
                acc["wanted"],
                F.xxhash64(rng_key, F.size(acc["taken"])),
            ),
            lambda n: make_state(
                acc["left"] - count, acc["wanted"] - n, F.array_append(acc["taken"], n)
            ),
        )

    return F.aggregate(
        counts,
        make_state(population, draws, F.array().cast("array<long>")),
        sample_category,
    )["taken"]


def split_quotas(quotas: DataFrame, depth: int, seed: int) -> DataFrame:
    """Split `quotas` (kind, quota) across `2 ** depth` shards, where `kind` is a zero-based category index.

    Each node of a binary tree samples half of its items without replacement for its left child; an odd item goes to a
    random side. Shards are thus distributed as if the items were randomly permuted, but only counts are processed. Each
    group of `CATEGORIES_PER_TREE` categories has its own tree, so row size stays bounded as categories are added, and
    shard sizes differ by at most one item per tree.

    Returns (shard, kind, first, count). A category's ranges `first .. first + count - 1` are disjoint and cover
    its quota.
    """
    counts = F.sort_array(F.collect_list(F.struct("kind", "quota")))["quota"]
    nodes = (
        quotas.groupBy(
            (F.col("kind") - F.col("kind") % CATEGORIES_PER_TREE).alias("first_kind")
        )
        .agg(counts.alias("counts"), F.sum("quota").alias("total"))
        .withColumns(
            {
                "node": F.lit(1).cast("long"),
                "firsts": F.transform("counts", lambda n: n * 0),
            }
        )
    )
    node = F.col("node")
    total = F.col("total")
    rng_key = F.xxhash64(F.lit(seed), "first_kind", "node")
    left_total = F.shiftright(total + rng_key.bitwiseAND(1), 1)
    left_counts = multivariate_hypergeometric(
        F.col("counts"), total, left_total, rng_key
    )
    left = F.struct(
        (2 * node).alias("node"),
        left_total.alias("total"),
        F.col("drawn").alias("counts"),
        "firsts",
    )
    right = F.struct(
        (2 * node + 1).alias("node"),
        (total - left_total).alias("total"),
        F.zip_with("counts", "drawn", lambda count, n: count - n).alias("counts"),
        F.zip_with("firsts", "drawn", lambda offset, n: offset + n).alias("firsts"),
    )
    for level in range(1, depth + 1):
        nodes = (
            nodes.withColumn("drawn", left_counts)
            .select("first_kind", F.inline(F.array(left, right)))
            .filter(total > 0)
        )
        if level % _LEVELS_PER_SHUFFLE == 0 or level == depth:
            # The data is small but about to fan out, so set the partition count explicitly rather than by data size.
            nodes = nodes.repartition(
                quotas.sparkSession.sparkContext.defaultParallelism,
                "first_kind",
                "node",
            )
    pos = F.col("place")
    shard = (node - (1 << depth)).alias("shard")
    return (
        nodes.select(
            shard,
            "first_kind",
            "firsts",
            F.posexplode("counts").alias("place", "count"),
        )
        .filter(F.col("count") > 0)
        .select(
            "shard",
            (F.col("first_kind") + pos).alias("kind"),
            F.col("firsts")[pos].alias("first"),
            "count",
        )
    )
