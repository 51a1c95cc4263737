"""Build a training mixture from raw documents: filter, deduplicate, decontaminate and mix.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
preserve the input columns, including extra ones, and every stage returns empty output for empty input. Texts are
never truncated. Null texts are treated as empty, null IDs sort last, and a null source is treated as a separate
source. The second stage keeps one row from each set of duplicate rows, and one from all texts that have no words.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.llm import decontamination, mixing, near_duplicates, quality, repeats
from tillwatch.llm.corpus import held_out, materialize_with_cleanup
from tillwatch.llm.queries import SOURCE_WEIGHTS, read


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.filter_by_quality(
        docs,
        quality.fit_quality_model(
            docs, read(spark, sf_dir, "labels").filter(~held_out())
        ),
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash group."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus and recompute `n_chars`."""
    return repeats.remove_repeats(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item or an excerpt, as the previous stage may have removed the rest."""
    return decontamination.drop_contaminated(
        docs, decontamination.with_excerpts(read(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mixture into shuffled shards."""
    return mixing.materialize_mixture(
        docs, mixing.plan_mixture(docs, mixing.cycling_weights(SOURCE_WEIGHTS))
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", drop_near_duplicates),
    ("repeats", remove_repeats),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`.

    Each stage's output is materialized in the shared directory and read back. The previous output and the stage's
    intermediate tables are then deleted.
    """

    def run_stages(n_stages: int) -> DataFrame:
        if not n_stages:
            return read(spark, sf_dir, "documents")
        name, stage = STAGES[n_stages - 1]
        return materialize_with_cleanup(
            lambda: stage(spark, run_stages(n_stages - 1), sf_dir), name
        )

    return run_stages(len(STAGES))
