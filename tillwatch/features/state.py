"""Feature state: the per-user and per-merchant history needed to compute features.

State is a single DataFrame with `STATE_SCHEMA`, keyed by `entity` and `entity_id`. The last location,
timestamp and device and the lifetime maximum amount are null for merchants.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.features.definitions import (
    DEFAULT_LIMITS,
    ENTITIES,
    MERCHANT,
    USER,
    HistoryLimits,
)
from tillwatch.operators.frames import ENTRIES
from tillwatch.operators.lookback import repeats_previous_row
from tillwatch.operators.slicing import SLICE_COLUMN, plan_slices
from tillwatch.schema import STATE_SCHEMA

# The id comes first because sorts compare their first column fastest.
STATE_KEY = ("entity_id", "entity")
ARRIVAL_ORDER = ("event_id",)
TIME_ORDER = ("ts", "event_id")

LAST_ARRIVAL = {
    "last_ts": "ts",
    "last_lat": "lat",
    "last_lon": "lon",
    "last_device": "device_id",
}
# Merchant state does not store these columns, so they are nulled on merchant rows before the shuffle.
_USER_COLUMNS = ("lat", "lon", "device_id")


def explode_by_entity(
    events: DataFrame, *columns: str, entities: Sequence[str] = ENTITIES
) -> DataFrame:
    """Explode each event into one row per entity type, with `entity`, `entity_id` and `columns`."""
    stack_args = ", ".join(f"'{entity}', {entity}_id" for entity in entities)
    return events.selectExpr(
        f"stack({len(entities)}, {stack_args}) AS (entity, entity_id)", *columns
    )


def aggregate_state(
    events: DataFrame,
    *,
    onto: DataFrame | None = None,
    order: Sequence[str] = ARRIVAL_ORDER,
    entities: Sequence[str] = ENTITIES,
    limits: HistoryLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Aggregate `events` in `order` into entity state, starting from the optional initial state `onto`.

    Each slice of an entity is aggregated independently. The initial state is merged as another partial aggregate.
    """
    columns = dict.fromkeys(
        [*order, "event_id", "amount", "merchant_id", *LAST_ARRIVAL.values()]
    )
    user_only_columns = {
        name: F.expr(f"if(entity = '{USER}', {name}, null)")
        for name in _USER_COLUMNS
        if name not in order
    }
    entity_events = explode_by_entity(events, *columns, entities=entities).withColumns(
        user_only_columns
    )
    slicing = plan_slices(entity_events, STATE_KEY, order)

    recency_window = Window.partitionBy(*STATE_KEY, SLICE_COLUMN).orderBy(
        *map(F.desc, order)
    )
    ranked = slicing.assign(slicing.thin_copies(entity_events)).withColumns(
        {
            "recency": F.dense_rank().over(recency_window),
            "is_copy": repeats_previous_row(order, recency_window),
            "depth": limits.column(),
        }
    )
    entry_expr = "struct(recency, struct(ts, amount, merchant_id) AS entry)"
    agg_exprs = [
        "count(*) AS n_events",
        "max(event_id) AS last_event_id",
        f"sort_array(collect_list({entry_expr}) FILTER (WHERE recency <= depth), false).entry AS history",
        f"max(greatest(amount, 0)) FILTER (WHERE entity = '{USER}') AS hist_max_amount",
        *[
            f"max({source}) FILTER (WHERE entity = '{USER}' AND recency = 1) AS {name}"
            for name, source in LAST_ARRIVAL.items()
        ],
    ]
    partials = (
        ranked.filter("NOT is_copy")
        .groupBy(*STATE_KEY, SLICE_COLUMN)
        .agg(*map(F.expr, agg_exprs))
    )
    if onto is not None:
        partials = _merge(
            partials.unionByName(onto.withColumn(SLICE_COLUMN, F.lit(-1))), limits
        )
    elif slicing.cuts:
        # Nearly all entities have a single slice and can skip the second shuffle.
        merged = _merge(partials.filter(slicing.is_split()), limits)
        partials = partials.filter(~slicing.is_split()).unionByName(
            merged, allowMissingColumns=True
        )
    return partials.to(STATE_SCHEMA)


def _merge(pieces: DataFrame, limits: HistoryLimits) -> DataFrame:
    """Merge each entity's partial states in slice order, skipping a history if later slices already fill the limit."""
    later_slices_window = (
        Window.partitionBy(*STATE_KEY)
        .orderBy(F.desc(SLICE_COLUMN))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    retained_histories = f"collect_list(struct({SLICE_COLUMN}, history)) FILTER (WHERE coalesce(n_later, 0) < depth)"
    agg_exprs = [
        "sum(n_events) AS n_events",
        "max(last_event_id) AS last_event_id",
        f"flatten(sort_array({retained_histories}).history) AS history",
        "max(hist_max_amount) AS hist_max_amount",
        *[f"max_by({name}, {SLICE_COLUMN}) AS {name}" for name in LAST_ARRIVAL],
    ]
    return (
        pieces.withColumns(
            {
                "n_later": F.sum("n_events").over(later_slices_window),
                "depth": limits.column(),
            }
        )
        .groupBy(*STATE_KEY, "depth")
        .agg(*map(F.expr, agg_exprs))
        .withColumn(
            "history", F.expr("slice(history, -least(size(history), depth), depth)")
        )
    )


def state_to_events(
    state: DataFrame,
    entity: str,
    columns: Collection[str],
    frame_columns: Collection[str],
) -> DataFrame:
    """Convert one entity type's state to events: each entity's last arrival, with any `columns` stored in state.

    The `frame_columns` of the full history are packed into `ENTRIES`, so a history is shuffled and sorted as one row.
    """
    history_fields = [
        name for name in ("ts", "amount", "merchant_id") if name != f"{entity}_id"
    ]
    column_exprs = {source: name for name, source in LAST_ARRIVAL.items()} | {
        "hist_max_amount": "hist_max_amount"
    }
    column_exprs |= {
        name: f"element_at(history.{name}, -1)" for name in history_fields
    } | {f"{entity}_id": "entity_id"}
    select_exprs = [
        f"{expr} AS {name}" for name, expr in column_exprs.items() if name in columns
    ]
    if array_exprs := [
        f"history.{name} AS {name}" for name in history_fields if name in frame_columns
    ]:
        select_exprs.append(f"struct({', '.join(array_exprs)}) AS {ENTRIES}")
    return state.filter(f"entity = '{entity}' AND size(history.ts) > 0").selectExpr(
        *select_exprs
    )


def get_user_state(state: DataFrame) -> DataFrame:
    """Return the user state, with one row per user."""
    users = state.filter(F.col("entity") == USER)
    return users.select(
        F.col("entity_id").alias("user_id"), "history", *LAST_ARRIVAL, "hist_max_amount"
    )


def get_merchant_state(state: DataFrame) -> DataFrame:
    """Return the merchant state, with one row per merchant."""
    return state.filter(F.col("entity") == MERCHANT).select(
        F.col("entity_id").alias("merchant_id"),
        F.transform("history", lambda entry: entry.dropFields("merchant_id")).alias(
            "history"
        ),
        F.size("history").alias("history_len"),
    )
