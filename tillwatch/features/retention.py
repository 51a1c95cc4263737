"""Features with user and merchant state eviction, by idle timeout or by an LRU cap on the entity count.

Every eviction policy reduces to flagging the events at which an entity's state is reset. A running count
of those flags assigns each event an epoch, and history is then tracked per entity and epoch.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.features.definitions import (
    DEFAULT_LIMITS,
    ENTITIES,
    Feature,
    HistoryLimits,
)
from tillwatch.features.state import (
    ARRIVAL_ORDER,
    STATE_KEY,
    aggregate_state,
    explode_by_entity,
)
from tillwatch.features.vector import featurize
from tillwatch.functions.clock import DAY
from tillwatch.operators.lookback import with_lookback, build_timeline
from tillwatch.operators.reuse import with_reuse_distance
from tillwatch.operators.running import numbered, with_running_aggregates
from tillwatch.operators.slicing import Slicing, plan_slices
from tillwatch.runtime import materialize
from tillwatch.schema import STATE_SCHEMA

IDLE_LIMIT_SEC = 3 * DAY
MAX_ENTITIES = 250_000

_RESETS = {entity: f"{entity}_resets" for entity in ENTITIES}


def features_with_idle_limit(
    events: DataFrame,
    idle_limit_sec: float = IDLE_LIMIT_SEC,
    keep: Sequence[str] = ("event_id", "ts"),
    limits: HistoryLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Compute the features, `user_resets` and `merchant_resets`, evicting entities after an idle timeout.

    An event resets its entity if it is more than `idle_limit_sec` later than all of that entity's earlier arrivals.
    """
    accesses = explode_by_entity(events, "event_id", "ts")
    slicing = plan_slices(accesses, STATE_KEY, ARRIVAL_ORDER)
    with_latest_ts = with_running_aggregates(
        slicing.gather(accesses).distinct(),
        slicing,
        earlier_maxima={"latest_ts": F.col("ts")},
    )
    is_reset = F.col("ts") - F.col("latest_ts") > idle_limit_sec
    return _compute_features_with_resets(
        events, with_latest_ts, slicing, is_reset, keep, limits
    )


def features_with_entity_cap(
    events: DataFrame,
    max_entities: int = MAX_ENTITIES,
    keep: Sequence[str] = ("event_id", "ts"),
    limits: HistoryLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Compute the features, `user_resets` and `merchant_resets` with an LRU cap of `max_entities` per entity type.

    Entity types whose cardinality is within the cap have no evictions, so their reuse distances are skipped.
    """
    _require_positive(max_entities)
    cardinalities = (
        explode_by_entity(events).distinct().groupBy("entity").count().collect()
    )
    entities_over_cap = [
        entity for entity, cardinality in cardinalities if cardinality > max_entities
    ]
    distances = materialize(
        _compute_reuse_distances(_get_entity_accesses(events, entities_over_cap))
    )
    slicing = plan_slices(distances, STATE_KEY, ARRIVAL_ORDER)
    is_reset = F.col("reuse_distance") >= max_entities
    return _compute_features_with_resets(
        events, slicing.assign(distances), slicing, is_reset, keep, limits
    )


def process_capped_batch(
    events: DataFrame,
    previous_state: DataFrame,
    max_entities: int,
    features: Mapping[str, Feature],
    keep: Sequence[str],
    limits: HistoryLimits = DEFAULT_LIMITS,
) -> tuple[DataFrame, DataFrame]:
    """Return the features of `events` and the updated state under an LRU cap, given the full capped `previous_state`."""
    evictions = _compute_lru_evictions(events, previous_state, max_entities)
    arrivals = (
        evictions.filter("is_arrival")
        .groupBy("event_id")
        .pivot("entity", list(ENTITIES))
    )
    epochs = arrivals.agg(
        F.max("resets").alias("resets"), F.max("lasts").alias("lasts")
    )
    with_epochs = materialize(
        events.dropDuplicates(["event_id"]).join(epochs, "event_id")
    )
    accessed_state, retained_state = (
        previous_state.join(
            evictions.filter(condition), list(STATE_KEY), "left_semi"
        ).to(STATE_SCHEMA)
        for condition in ("NOT is_arrival AND n_visits > 1", "NOT is_arrival AND lasts")
    )

    def aggregate_last_epoch(entity: str) -> DataFrame:
        initial_state = retained_state.filter(F.col("entity") == entity)
        return aggregate_state(
            with_epochs.filter(f"{entity}_lasts"),
            onto=initial_state,
            entities=[entity],
            limits=limits,
        )

    state = materialize(reduce(DataFrame.union, map(aggregate_last_epoch, ENTITIES)))
    n_evicted = F.col("n_rows") - max_entities
    eviction_cutoffs = numbered(
        state.select("entity", "last_event_id"),
        ["last_event_id"],
        ["entity"],
        (n_evicted,) * 2,
    )
    for entity, event_id, *_ in eviction_cutoffs.collect():
        state = state.filter(
            (F.col("entity") != entity) | (F.col("last_event_id") > event_id)
        )
    return (
        featurize(
            with_epochs,
            features,
            keep=keep,
            state=accessed_state,
            limits=limits,
            epochs=_RESETS,
        ),
        state,
    )


def _compute_lru_evictions(
    events: DataFrame, previous_state: DataFrame, max_entities: int
) -> DataFrame:
    """Return each access with its entity's running `resets` count and `lasts`, which is true in the final epoch.

    Each entity in the previous state counts as one earlier access at its last event, which restores the LRU order.
    """
    _require_positive(max_entities)
    prior_accesses = previous_state.select(
        *STATE_KEY,
        F.col("last_event_id").alias("event_id"),
        F.lit(False).alias("is_arrival"),
    )
    accesses = prior_accesses.unionByName(
        explode_by_entity(events, "event_id", "true AS is_arrival")
    )
    slicing = plan_slices(accesses, STATE_KEY, ARRIVAL_ORDER)
    lagged = with_lookback(
        build_timeline(numbered(accesses, ARRIVAL_ORDER, ["entity"])),
        slicing,
        depth=1,
        previous=["position"],
    )
    lagged = materialize(lagged.select(*accesses.columns, "position", "last_position"))

    repeat_accesses = with_reuse_distance(
        lagged.filter(F.isnotnull("last_position")), ["entity"], lagged.count()
    )
    distances = materialize(
        repeat_accesses.unionByName(
            lagged.filter(F.isnull("last_position")), allowMissingColumns=True
        )
    )
    reset_flag = F.when(F.col("reuse_distance") >= max_entities, 1).otherwise(0)
    totals = {"all_resets": reset_flag, "n_visits": F.lit(1)}
    reset_counts = with_running_aggregates(
        slicing.assign(distances), slicing, sums={"resets": reset_flag}, totals=totals
    )
    return materialize(
        reset_counts.withColumn("lasts", F.col("resets") == F.col("all_resets"))
    )


def _require_positive(max_entities: int) -> None:
    if max_entities < 1:
        raise ValueError(f"max_entities must be positive, not {max_entities}")


def count_cache_misses(events: DataFrame, caps: Sequence[int]) -> DataFrame:
    """Count cold misses, capacity misses and cache hits for each entity type and cap."""
    accesses = _get_entity_accesses(events)
    first_accesses = accesses.filter(F.isnull("last_position")).select(
        "entity", F.lit(True).alias("is_first")
    )
    entity_types = events.sparkSession.range(1).select(
        F.explode(F.lit(list(ENTITIES))).alias("entity")
    )
    arrivals = (
        _compute_reuse_distances(accesses)
        .unionByName(first_accesses, allowMissingColumns=True)
        .unionByName(entity_types, allowMissingColumns=True)
    )
    distance = F.col("reuse_distance")
    n_first = F.count("is_first")
    cache_stats = [
        F.struct(
            F.lit(cap).alias("max_entities"),
            n_first.alias("n_first"),
            F.count_if(distance >= cap).alias("n_forgotten"),
            F.count_if(distance < cap).alias("n_remembered"),
            F.least(n_first, F.lit(cap)).alias("n_tracked"),
        )
        for cap in caps
    ]
    return (
        arrivals.groupBy("entity")
        .agg(F.array(*cache_stats).alias("caps"))
        .select("entity", F.inline("caps"))
    )


def _get_entity_accesses(
    events: DataFrame, entities: Sequence[str] = ENTITIES
) -> DataFrame:
    """Return each user or merchant access with its stream `position` and that of the entity's previous access."""
    ids = events.select("event_id", "user_id", "merchant_id")
    slicing = plan_slices(explode_by_entity(ids, "event_id"), STATE_KEY, ARRIVAL_ORDER)
    accesses = build_timeline(
        explode_by_entity(numbered(ids, ARRIVAL_ORDER), "event_id", "position")
    )
    lagged = with_lookback(
        accesses.filter(F.col("entity").isin(list(entities))),
        slicing,
        depth=1,
        previous=["position"],
    )
    return materialize(
        lagged.select(*STATE_KEY, "event_id", "position", "last_position")
    )


def _compute_reuse_distances(accesses: DataFrame) -> DataFrame:
    n_arrivals = accesses.agg(F.max("position")).first()[0] or 0
    return with_reuse_distance(
        accesses.filter(F.isnotnull("last_position")), ["entity"], n_arrivals
    )


def _compute_features_with_resets(
    events: DataFrame,
    accesses: DataFrame,
    slicing: Slicing,
    is_reset: Column,
    keep: Sequence[str],
    limits: HistoryLimits,
) -> DataFrame:
    reset_counts = with_running_aggregates(
        accesses, slicing, sums={"resets": F.when(is_reset, 1).otherwise(0)}
    ).filter(F.col("resets") > 0)
    epochs = reset_counts.groupBy("event_id").agg(
        *[
            F.max(F.when(F.col("entity") == entity, F.col("resets"))).alias(name)
            for entity, name in _RESETS.items()
        ]
    )
    with_epochs = (
        events.dropDuplicates(["event_id"])
        .join(epochs, "event_id", "left")
        .fillna(0, list(_RESETS.values()))
    )
    return featurize(
        materialize(with_epochs),
        keep=[*keep, *_RESETS.values()],
        limits=limits,
        epochs=_RESETS,
    )
