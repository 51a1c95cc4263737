"""Brute-force reference implementation of the features, scanning the full history for each payment."""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate

DEPTHS = (64, 128)


def _sequential_sum(values: Iterable[float]) -> float:
    return list(accumulate(values, initial=0.0))[-1]


def _chord_distance_km(start: dict, end: dict) -> float:
    """Compute the great-circle distance from the chord length, independently of the haversine formula."""

    def to_cartesian(point: dict) -> tuple[float, float, float]:
        lat = math.radians(point["lat"])
        lon = math.radians(point["lon"])
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    return (
        6371.0088 * 2 * math.asin(math.dist(to_cartesian(start), to_cartesian(end)) / 2)
    )


def features_of(
    now: dict,
    earlier: Sequence[dict],
    at_merchants: Sequence[dict] | None = None,
    depths=DEPTHS,
) -> dict:
    """Compute features for the payment `now`. If given, `at_merchants` replaces `earlier` as the merchant history."""
    user_history = [row for row in earlier if row["user_id"] == now["user_id"]]
    at_merchants = earlier if at_merchants is None else at_merchants
    merchant_history = [
        row for row in at_merchants if row["merchant_id"] == now["merchant_id"]
    ]

    def values_in_window(
        rows: Sequence[dict], seconds: float, column: str = "amount"
    ) -> list:
        return [row[column] for row in rows if 0 <= now["ts"] - row["ts"] <= seconds]

    recent = user_history[-depths[0] :]
    last = user_history[-1] if user_history else now
    amounts = values_in_window(recent, math.inf)
    merchant_amounts = values_in_window(merchant_history[-depths[1] :], 3600)
    mean = _sequential_sum(amounts) / max(len(amounts), 1)
    mean_square = _sequential_sum(amount * amount for amount in amounts) / max(
        len(amounts), 1
    )
    stddev = math.sqrt(max(mean_square - mean * mean, 0))
    max_amount = max((row["amount"] for row in user_history), default=0)
    elapsed_sec = now["ts"] - last["ts"] if 0 < last["ts"] < now["ts"] else 0
    return {
        "event_id": now["event_id"],
        "amount": now["amount"],
        "amount_log": math.log(1 + now["amount"]),
        "hour_of_day": now["ts"] % 86_400 // 3600,
        "user_txn_count_5m": len(values_in_window(recent, 300)),
        "user_txn_count_1h": len(values_in_window(recent, 3600)),
        "user_txn_count_24h": len(values_in_window(recent, 86_400)),
        "user_amount_sum_1h": sum(values_in_window(recent, 3600)),
        "user_amount_sum_24h": sum(values_in_window(recent, 86_400)),
        "user_amount_mean_hist": mean,
        "user_amount_std_hist": stddev,
        "amount_zscore": bool(amounts) * (now["amount"] - mean) / (stddev + 1e-6),
        "amount_to_hist_max_ratio": (max_amount > 0)
        * now["amount"]
        / (max_amount + 1e-6),
        "time_since_last_sec": elapsed_sec,
        "user_distinct_merchants_hist": len(
            set(values_in_window(recent, math.inf, "merchant_id"))
        ),
        "geo_dist_from_last_km": _chord_distance_km(last, now),
        "geo_speed_kmh": _chord_distance_km(last, now) / (elapsed_sec / 3600 + 1e-6),
        "device_changed": int(last["device_id"] != now["device_id"]),
        "is_new_user": int(not user_history),
        "merchant_txn_count_1h": len(merchant_amounts),
        "merchant_amount_mean_1h": sum(merchant_amounts)
        / max(len(merchant_amounts), 1),
    }


def compute_all_features(payments: Sequence[dict], depths=DEPTHS) -> list[dict]:
    """Compute features for every payment, treating the input order as arrival order."""
    return [
        features_of(row, payments[:index], depths=depths)
        for index, row in enumerate(payments)
    ]


def iter_retained_histories(
    payments: Sequence[dict], idle_ttl_sec: float | None
) -> Iterator[tuple[dict, list, list]]:
    """Yield each payment with its user and merchant histories, after evicting keys idle for longer than the TTL."""
    users, merchants = {}, {}
    for row, max_ts in zip(payments, accumulate((row["ts"] for row in payments), max)):
        for store in (users, merchants) if idle_ttl_sec is not None else ():
            for key in [
                key
                for key, history in store.items()
                if max_ts - max(event["ts"] for event in history) > idle_ttl_sec
            ]:
                del store[key]
        histories = users.setdefault(row["user_id"], []), merchants.setdefault(
            row["merchant_id"], []
        )
        yield row, *map(list, histories)
        for history in histories:
            history.append(row)


def compute_capped_features(payments: Sequence[dict], capacity: int) -> Iterator[dict]:
    """Yield features and history lengths, with user and merchant state each in an LRU cache of `capacity` keys."""
    stores = {"user_id": {}, "merchant_id": {}}
    for row in payments:
        histories = [store.pop(row[key], []) for key, store in stores.items()]
        lengths = {
            "user_history_len": len(histories[0][-DEPTHS[0] :]),
            "merchant_history_len": len(histories[1][-DEPTHS[1] :]),
        }
        yield features_of(row, *histories) | lengths
        for (key, store), history in zip(stores.items(), histories):
            store[row[key]] = [*history, row]
            if len(store) > capacity:
                del store[next(iter(store))]


def compute_reuse_distances(ids: Sequence[int]) -> list[int | None]:
    """For each ID, return the number of distinct IDs since its previous occurrence, or None if there is none."""
    last_index, distances = {}, []
    for index, entity_id in enumerate(ids):
        distances.append(
            len(set(ids[last_index[entity_id] + 1 : index]))
            if entity_id in last_index
            else None
        )
        last_index[entity_id] = index
    return distances
