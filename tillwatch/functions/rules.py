"""Rule-based detection of the four known attack patterns, as column expressions over the features."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Attack patterns in priority order: the first match labels the transaction.
PATTERNS = ("velocity_attack", "geo_impossible", "amount_anomaly", "account_takeover")
NO_PATTERN = "legit"

RULE_FEATURES = (
    "user_txn_count_5m",
    "amount_zscore",
    "amount_to_hist_max_ratio",
    "geo_dist_from_last_km",
    "geo_speed_kmh",
    "device_changed",
)


@dataclass(frozen=True)
class RuleThresholds:
    """Thresholds for the fraud detection rules."""

    burst_count: int = 3
    probe_ratio: float = 0.15
    jump_km: float = 500.0
    travel_kmh: float = 1000.0
    spike_zscore: float = 6.0
    spike_ratio: float = 3.0

    def flags(self) -> dict[str, Column]:
        """Return one boolean column per pattern, computed from the columns in `RULE_FEATURES`."""
        is_burst = F.col("user_txn_count_5m") >= self.burst_count
        is_geo_jump = F.col("geo_dist_from_last_km") >= self.jump_km
        relative_amount = F.col("amount_to_hist_max_ratio")
        return {
            "velocity_attack": is_burst & (relative_amount < self.probe_ratio),
            "geo_impossible": is_geo_jump & (F.col("geo_speed_kmh") > self.travel_kmh),
            "amount_anomaly": (F.col("amount_zscore") > self.spike_zscore)
            & (relative_amount > self.spike_ratio),
            "account_takeover": (F.col("device_changed") == 1)
            & (is_geo_jump | is_burst),
        }


DEFAULT_RULES = RuleThresholds()


def matched_patterns() -> Column:
    """Return the names of the flag columns that are true."""
    return F.array_compact(F.array(*[F.when(F.col(name), name) for name in PATTERNS]))


def flag_count() -> Column:
    """Count the flag columns that are true."""
    return sum(F.col(name).cast("int") for name in PATTERNS)


def first_pattern() -> Column:
    """Return the name of the first true flag column, or 'legit' if there is none."""
    return F.coalesce(
        *[F.when(F.col(name), name) for name in PATTERNS], F.lit(NO_PATTERN)
    )


def risk_score() -> Column:
    """Return the fraction of rules that fired."""
    return flag_count() / len(PATTERNS)
