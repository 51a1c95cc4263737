"""Tests that window aggregation cost depends on the frame size rather than the history depth."""

import numpy as np
import pyarrow as pa
import pytest

from tillwatch.operators import frames
from tillwatch.operators.frames import ANSWERED, OPENS_GROUP, REMEMBERED, WindowFrame


def compute_frame_aggregate(
    timestamps: np.ndarray, output_mask: np.ndarray, depth: int, frame: WindowFrame
) -> list[float]:
    flags = {
        REMEMBERED: np.ones(len(timestamps), bool),
        ANSWERED: output_mask,
        OPENS_GROUP: np.arange(len(timestamps)) == 0,
    }
    (batch,) = frames.reduce_frames(
        [pa.record_batch({"ts": timestamps} | flags)], depth, {"found": frame}
    )
    return batch["found"].to_pylist()


@pytest.mark.parametrize("step", [1, 3])
def test_short_frame_aggregates_only_offsets_within_range(monkeypatch, step):
    input_lengths = set()
    original_aggregate = frames._aggregate

    def spy_aggregate(name, values, frame_mask):
        input_lengths.add(len(values))
        return original_aggregate(name, values, frame_mask)

    monkeypatch.setattr(frames, "_aggregate", spy_aggregate)
    actual = compute_frame_aggregate(
        np.arange(4000.0),
        np.arange(4000) % step == 0,
        128,
        WindowFrame("sum", max_age=2),
    )
    assert actual == [sum(range(max(0, ts - 2), ts)) for ts in range(0, 4000, step)]
    assert input_lengths == {2}


def test_late_row_frame_includes_oldest_history_entries():
    timestamps = np.append(np.arange(100.0), 1.5)
    assert compute_frame_aggregate(
        timestamps, np.ones(101, bool), 128, WindowFrame("count", max_age=2)
    ) == [0, 1, *[2] * 99]


@pytest.mark.parametrize("aggregate", ["count", "distinct"])
@pytest.mark.parametrize("depth", [1, 254, 255, 256, 300])
def test_counts_are_exact_at_any_depth(aggregate, depth):
    actual = compute_frame_aggregate(
        np.arange(400.0), np.ones(400, bool), depth, WindowFrame(aggregate)
    )
    assert actual == [min(i, depth) for i in range(400)]
