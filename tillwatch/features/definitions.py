"""Definitions of the twenty features, shared by batch tables, lookups and streams.

A feature is a formula over the payment's own columns and lookback values from its user's or merchant's history.
Each feature declares its dependencies, so a job computes only what the requested features need.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.functions.arithmetic import safe_divide
from tillwatch.functions.clock import DAY, HOUR, MINUTE, hour_of_day
from tillwatch.functions.geo import great_circle_km
from tillwatch.operators.frames import WindowFrame

USER = "user"
MERCHANT = "merchant"
ENTITIES = (USER, MERCHANT)

# Added to denominators to avoid division by zero.
EPSILON = 1e-6


@dataclass(frozen=True)
class HistoryLimits:
    """Maximum number of most recently arrived events retained per user and per merchant."""

    per_user: int = 64
    per_merchant: int = 128

    def __post_init__(self) -> None:
        if min(self.per_user, self.per_merchant) < 1:
            raise ValueError("a history must hold at least one entry")

    def of(self, entity: str) -> int:
        """Return the limit for 'user' or 'merchant'."""
        return self.per_user if entity == USER else self.per_merchant

    def column(self) -> Column:
        """Return an expression that selects the limit based on each row's `entity` column."""
        return F.expr(f"if(entity = '{USER}', {self.per_user}, {self.per_merchant})")


DEFAULT_LIMITS = HistoryLimits()


@dataclass(frozen=True)
class Feature:
    """A formula and its inputs: the payment's `columns` and the values `with_lookback` computes for `entity`.

    `maxima` maps the name of each lifetime maximum to its source column.
    """

    formula: Callable[[], Column]
    entity: str | None = None
    columns: tuple[str, ...] = ()
    previous: tuple[str, ...] = ()
    maxima: Mapping[str, str] = field(default_factory=dict)
    frames: Mapping[str, WindowFrame] = field(default_factory=dict)

    @cached_property
    def value(self) -> Column:
        """The formula as a column expression, built once and cached."""
        return self.formula()

    @property
    def inputs(self) -> list[str]:
        """The payment columns that must be read for this feature."""
        frame_columns = [
            name for frame in self.frames.values() for name in ("ts", frame.column)
        ]
        return [*self.columns, *self.previous, *self.maxima.values(), *frame_columns]


def make_frame_feature(entity: str, aggregate_name: str, frame: WindowFrame) -> Feature:
    """Create a feature that returns a single window aggregate unchanged."""
    return Feature(
        lambda: F.col(aggregate_name), entity, frames={aggregate_name: frame}
    )


_MOMENT_FRAMES = {
    "_n_past": WindowFrame("count"),
    "_sum_past": WindowFrame("sum", "amount"),
    "_squares_past": WindowFrame("sum_of_squares", "amount"),
}
_MERCHANT_HOUR_FRAMES = {
    "_n_sales": WindowFrame("count", max_age=HOUR),
    "_sum_sales": WindowFrame("sum", "amount", HOUR),
}


def _mean() -> Column:
    return safe_divide("_sum_past", "_n_past")


def _stddev() -> Column:
    mean = _mean()
    variance = F.nanvl(
        safe_divide("_squares_past", "_n_past") - mean * mean, F.lit(0.0)
    )
    return F.sqrt(F.greatest(variance, F.lit(0.0)))


def _zscore() -> Column:
    return F.when(
        F.col("_n_past") > 0, (F.col("amount") - _mean()) / (_stddev() + EPSILON)
    ).otherwise(0.0)


def _ratio_to_maximum() -> Column:
    max_amount = F.col("hist_max_amount")
    return F.when(max_amount > 0, F.col("amount") / (max_amount + EPSILON)).otherwise(
        0.0
    )


def _seconds_since_last() -> Column:
    """Return the seconds since the previous arrival. A previous timestamp of 0 or less is treated as unset."""
    return F.when(
        F.col("last_ts") > 0, F.greatest(F.col("ts") - F.col("last_ts"), F.lit(0.0))
    ).otherwise(0.0)


def _distance() -> Column:
    return great_circle_km(
        F.col("last_lat"), F.col("last_lon"), F.col("lat"), F.col("lon")
    )


def _speed() -> Column:
    return _distance() / (_seconds_since_last() / HOUR + EPSILON)


def _indicator(condition: Column) -> Column:
    return F.when(condition, 1.0).otherwise(0.0)


FEATURES: Mapping[str, Feature] = {
    "amount": Feature(lambda: F.col("amount"), columns=("amount",)),
    "amount_log": Feature(lambda: F.log1p("amount"), columns=("amount",)),
    "hour_of_day": Feature(lambda: hour_of_day().cast("double"), columns=("ts",)),
    "user_txn_count_5m": make_frame_feature(
        USER, "_n_5m", WindowFrame("count", max_age=5 * MINUTE)
    ),
    "user_txn_count_1h": make_frame_feature(
        USER, "_n_1h", WindowFrame("count", max_age=HOUR)
    ),
    "user_txn_count_24h": make_frame_feature(
        USER, "_n_24h", WindowFrame("count", max_age=DAY)
    ),
    "user_amount_sum_1h": make_frame_feature(
        USER, "_sum_1h", WindowFrame("sum", "amount", HOUR)
    ),
    "user_amount_sum_24h": make_frame_feature(
        USER, "_sum_24h", WindowFrame("sum", "amount", DAY)
    ),
    "user_amount_mean_hist": Feature(_mean, USER, frames=_MOMENT_FRAMES),
    "user_amount_std_hist": Feature(_stddev, USER, frames=_MOMENT_FRAMES),
    "amount_zscore": Feature(_zscore, USER, frames=_MOMENT_FRAMES),
    "amount_to_hist_max_ratio": Feature(
        _ratio_to_maximum, USER, maxima={"hist_max_amount": "amount"}
    ),
    "time_since_last_sec": Feature(_seconds_since_last, USER, previous=("ts",)),
    "user_distinct_merchants_hist": make_frame_feature(
        USER, "_n_merchants", WindowFrame("distinct", "merchant_id")
    ),
    "geo_dist_from_last_km": Feature(_distance, USER, previous=("lat", "lon")),
    "geo_speed_kmh": Feature(_speed, USER, previous=("ts", "lat", "lon")),
    "device_changed": Feature(
        lambda: _indicator(F.col("device_id") != F.col("last_device_id")),
        USER,
        previous=("device_id",),
    ),
    "is_new_user": Feature(
        lambda: _indicator(F.isnull("last_device_id")), USER, previous=("device_id",)
    ),
    "merchant_txn_count_1h": Feature(
        lambda: F.col("_n_sales"), MERCHANT, frames=_MERCHANT_HOUR_FRAMES
    ),
    "merchant_amount_mean_1h": Feature(
        lambda: safe_divide("_sum_sales", "_n_sales"),
        MERCHANT,
        frames=_MERCHANT_HOUR_FRAMES,
    ),
}


def select_features(*names: str) -> dict[str, Feature]:
    """Return the named features in the order given."""
    return {name: FEATURES[name] for name in names}
