"""Calibrate raw scores into fraud probabilities. Training with balanced class weights heavily inflates raw scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.evaluation.curves import calibration
from tillwatch.evaluation.isotonic import fit_isotonic_blocks, with_calibrated_score
from tillwatch.evaluation.ranking import MODEL_KEYS, score_distribution
from tillwatch.functions.arithmetic import to_exact_fraction
from tillwatch.functions.validity import is_labelled, stored_label
from tillwatch.model.split import TEST_FRACTION
from tillwatch.operators.joins import skew_safe_left_join
from tillwatch.operators.quantiles import exact_quantiles
from tillwatch.runtime import materialize
from tillwatch.schema import DOUBLE, FLOAT, INT, LONG, STRING, layout
from tillwatch.sources import files
from tillwatch.sources.logs import read_score_log, filter_timestamped_scores
from tillwatch.sources.tables import read_table, write_and_read, write_table

MAP_SCHEMA = layout(
    model_name=STRING,
    ts_split=DOUBLE,
    low=DOUBLE,
    high=DOUBLE,
    n_rows=LONG,
    n_fraud=LONG,
)
CALIBRATED_SCHEMA = layout(
    model_name=STRING, event_id=LONG, is_fraud=INT, score=FLOAT, calibrated_score=DOUBLE
)


def recalibrate_scores(
    spark: SparkSession, score_log: str, output: str, test_share: float = TEST_FRACTION
) -> DataFrame:
    """Fit an isotonic calibration map per model on labelled rows up to the split time, and apply it to later rows.

    Writes the `maps`, the later rows as `calibrated`, their `curves` before and after calibration, and `rows.json`
    with counts of excluded rows, overwriting existing output. A model without labels gets no map or calibrated rows.
    """
    score_log_df = read_score_log(spark, score_log)
    scores_df = materialize(filter_timestamped_scores(score_log_df).distinct())
    n_read = score_log_df.count()
    n_usable = filter_timestamped_scores(score_log_df).count()
    n_used = scores_df.count()
    row_counts = {
        "read": n_read,
        "used": n_used,
        "unusable": n_read - n_usable,
        "repeated": n_usable - n_used,
    }
    files.write_metadata(spark, f"{output}/rows.json", row_counts)

    write_table(
        _fit_calibration_maps(scores_df.filter(is_labelled()), test_share),
        f"{output}/maps",
    )
    return _apply_calibration_maps(scores_df, f"{output}/maps", output)


def apply_saved_maps(
    spark: SparkSession, score_log: str, maps: str, output: str
) -> DataFrame:
    """Apply each model's saved calibration map to the scores after that map's split time.

    Writes `calibrated` and `curves`.
    """
    return _apply_calibration_maps(
        materialize(
            filter_timestamped_scores(read_score_log(spark, score_log)).distinct()
        ),
        maps,
        output,
    )


def _fit_calibration_maps(labelled_df: DataFrame, test_share: float) -> DataFrame:
    train_fraction = 1 - to_exact_fraction(test_share)
    timestamps_df = labelled_df.select(*MODEL_KEYS, "event_id", "ts")
    splits_df = exact_quantiles(
        timestamps_df,
        "ts",
        train_fraction.denominator,
        MODEL_KEYS,
        [train_fraction.numerator],
    )
    with_split_df = skew_safe_left_join(
        labelled_df,
        splits_df.selectExpr(*MODEL_KEYS, "quantile AS ts_split"),
        MODEL_KEYS,
        "event_id",
    )
    return fit_isotonic_blocks(
        with_split_df.filter("ts <= ts_split"), [*MODEL_KEYS, "ts_split"]
    ).to(MAP_SCHEMA)


def _apply_calibration_maps(scores_df: DataFrame, maps: str, output: str) -> DataFrame:
    blocks_df = read_table(scores_df.sparkSession, maps, MAP_SCHEMA)
    with_split_df = skew_safe_left_join(
        scores_df,
        blocks_df.select(*MODEL_KEYS, "ts_split").distinct(),
        MODEL_KEYS,
        "event_id",
    )
    holdout_df = with_split_df.filter("ts > ts_split").select(
        *MODEL_KEYS, "event_id", stored_label(), "score"
    )
    calibrated_df = write_and_read(
        with_calibrated_score(holdout_df, blocks_df).to(CALIBRATED_SCHEMA),
        f"{output}/calibrated",
    )

    stage_cols = [
        F.col("score").cast("double").alias("before"),
        F.col("calibrated_score").alias("after"),
    ]
    unpivoted_df = calibrated_df.filter(is_labelled()).unpivot(
        [*MODEL_KEYS, "event_id", "is_fraud"], stage_cols, "stage", "score"
    )
    group_keys = [*MODEL_KEYS, "stage"]
    write_table(
        calibration(
            materialize(score_distribution(unpivoted_df, group_keys, has_copies=False)),
            group_keys,
        ),
        f"{output}/curves",
    )
    return calibrated_df
