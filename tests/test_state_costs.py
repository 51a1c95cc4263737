"""Shuffle cost of aggregating payments into entity state."""

from tests.support import START_TS, create_df, make_payment, collect_records
from tillwatch.features import state


def test_only_split_entities_are_merged_in_a_second_shuffle(
    spark, tiny_slices, monkeypatch
):
    merge_inputs, original_merge = [], state._merge
    monkeypatch.setattr(
        state,
        "_merge",
        lambda partials_df, limits: merge_inputs.append(partials_df)
        or original_merge(partials_df, limits),
    )
    rows = [
        make_payment(i, START_TS + i, user_id=i % 50, merchant_id=77)
        for i in range(200)
    ]
    state_by_entity = {
        row["entity_id"]: row
        for row in collect_records(
            state.aggregate_state(create_df(spark, rows + rows[::9]))
        )
    }

    assert {row["entity_id"] for row in collect_records(*merge_inputs)} == {77}
    assert {
        key: row["n_events"] for key, row in state_by_entity.items()
    } == dict.fromkeys(range(50), 4) | {77: 200}
    assert [entry["ts"] for entry in state_by_entity[77]["history"]] == [
        row["ts"] for row in rows[-128:]
    ]
    assert (state_by_entity[3]["last_lat"], state_by_entity[77]["last_lat"]) == (
        40.0,
        None,
    )
