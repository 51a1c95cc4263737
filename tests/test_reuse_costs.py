"""Shuffle cost of reuse distances: each access is shuffled twice, by block column and by block row."""

import random

from tests.support import assert_same_rows, get_physical_plan
from tillwatch.operators.reuse import with_reuse_distance


def test_reuse_distance_is_computed_without_join(spark, tiny_slices):
    rng, accesses = random.Random(5), []
    for stream, n_entities in (("few", 7), ("many", 150)):
        entity_ids = [rng.randrange(n_entities) for _ in range(600)]
        last_positions = {}
        for position, entity_id in enumerate(entity_ids, start=1):
            if last_position := last_positions.get(entity_id):
                accesses.append(
                    (
                        stream,
                        position,
                        last_position,
                        len(set(entity_ids[last_position : position - 1])),
                    )
                )
            last_positions[entity_id] = position
    expected_df = spark.createDataFrame(
        accesses,
        "stream string, position long, last_position long, reuse_distance long",
    )
    actual_df = with_reuse_distance(expected_df.drop("reuse_distance"), ["stream"], 600)
    assert "Join" not in get_physical_plan(actual_df)
    assert_same_rows(
        actual_df, [dict(zip(expected_df.columns, access)) for access in accesses]
    )
