"""Queries that apply the fraud detection rules to the stored transactions."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.evaluation import rules
from tillwatch.functions.rules import first_pattern, risk_score
from tillwatch.functions.validity import stored_label
from tillwatch.plans.inputs import events


def rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's flags for card testing, impossible travel, abnormal amount and account takeover."""
    return rules.flagged(events(spark, data_dir))


def rule_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's rule-based risk score and first matching fraud pattern."""
    flagged_df = rules.flagged(events(spark, data_dir), ["event_id", "is_fraud"])
    return flagged_df.select(
        "event_id",
        risk_score().alias("score"),
        first_pattern().alias("pattern"),
        stored_label(),
    )


def rule_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rule's alert count, precision, recall and number of frauds that only it detects."""
    return rules.rule_performance(events(spark, data_dir))


def fraud_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's fraud episodes, with the position of the first flagged event and the amount spent before it."""
    return rules.fraud_episodes(events(spark, data_dir))
