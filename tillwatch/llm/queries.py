"""Named queries that run the corpus operators over the full tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwatch.llm import (
    alignment,
    decontamination,
    embedding_duplicates,
    extraction,
    language,
    licenses,
    mixing,
    near_duplicates,
    quality,
    repeats,
    search,
    urls,
)
from tillwatch.llm.corpus import held_out
from tillwatch.llm.encoders import ByteLevelEncoder, PieceEncoder
from tillwatch.plans.inputs import get_table_path
from tillwatch.sources.tables import create_summary_df

# Crawl-specific URL rules, as (host, path, verdict).
URL_RULES = (
    ("net", "/", urls.BLOCK),
    ("example.net", "/en/", urls.ALLOW),
    ("example.com", "/de/", urls.BLOCK),
    ("org", "/fr/", urls.ALLOW),
)
# Advertising, adult, gambling, pharmacy and spam sites, blocked when no rule in URL_RULES matches.
BLOCKED_HOSTS = tuple(
    f"{site}.example.{tld}"
    for site in (
        "ads-track",
        "adult-x",
        "casino-win",
        "cheap-pills",
        "free-bets",
        "spam-farm",
    )
    for tld in ("com", "net", "org")
)
SOURCE_WEIGHTS = (1, 2, 3)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(get_table_path(data_dir, table))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, excluding held-out labels from training."""
    docs = read(spark, data_dir, "documents")
    model = quality.fit_quality_model(
        docs, read(spark, data_dir, "labels").filter(~held_out())
    )
    scored = docs.select(
        "doc_id",
        held_out().alias("held_out"),
        quality.quality_score(model).alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= quality.MIN_SCORE).cast("int")
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's license labels, restriction score and word positions of the three base phrases."""
    base_findings = F.filter(
        "findings",
        lambda f: (f["kind"] == "notice") & f["text"].isin(*licenses.BASE_PHRASES),
    )
    return (
        licenses.scan_licenses(read(spark, data_dir, "documents"))
        .withColumn("base", base_findings)
        .select(
            "doc_id",
            "n_words",
            F.size("base").cast("long").alias("n_base"),
            F.array_min("base.word").alias("first_word"),
            F.array_max("base.word").alias("last_word"),
            F.array_join(
                F.sort_array(F.array_distinct(F.flatten("base.labels"))), ","
            ).alias("base_labels"),
            F.array_join("labels", ",").alias("labels"),
            "score",
        )
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked and report the matching rule."""
    schema = StructType.fromDDL("host string, path string, verdict string")
    rules = urls.publish_rules(create_summary_df(spark, URL_RULES, schema))
    blocklist = urls.publish_rules(
        create_summary_df(
            spark, [(host, "", urls.BLOCK) for host in BLOCKED_HOSTS], schema
        )
    )
    return urls.classify_urls(read(spark, data_dir, "pages"), rules, blocklist)


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document, excluding held-out documents from training."""
    docs = read(spark, data_dir, "documents")
    model = language.fit_language_model(docs.filter(~held_out()))
    return docs.select(
        "doc_id", language.identify_language(model).alias("guess")
    ).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("guess.lang").alias("lang_pred"),
        "guess.score",
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the match count and highest similarity."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return decontamination.find_contamination(
        docs, read(spark, data_dir, "benchmark")
    ).select(
        "row.doc_id",
        (F.size("matches") > 0).alias("contaminated"),
        F.size("matches").cast("long").alias("n_items"),
        F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)).alias("similarity"),
        "matches",
    )


def repeat_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many bytes of each document duplicate earlier text, with a SHA-256 digest of the remainder."""
    text, spans = F.col("row.text"), F.col("spans")
    return repeats.find_repeated_spans(
        read(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "row.doc_id",
        F.coalesce(F.octet_length(text), F.lit(0)).cast("long").alias("n_bytes"),
        F.aggregate(
            spans,
            F.lit(0).cast("long"),
            lambda acc, span: acc + span["stop"] - span["start"],
        ).alias("n_removed"),
        F.size(spans).cast("long").alias("n_spans"),
        F.sha2(repeats.remove_spans(text, spans), 256).alias("kept_sha256"),
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page, removing boilerplate and markup."""
    extracted = extraction.extract_main_text(read(spark, data_dir, "pages"))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "n_blocks", "n_repeated")


def mixture_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a mixture whose source weights cycle through 1, 2, 3."""
    docs = read(spark, data_dir, "documents")
    return mixing.count_sampled_words(
        mixing.plan_mixture(docs, mixing.cycling_weights(SOURCE_WEIGHTS))
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum id in its near-duplicate group."""
    groups = near_duplicates.near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level tokens with its subword pieces and report the frequency of the aligned pairs."""
    aligned = alignment.align_tokens(
        read(spark, data_dir, "documents"), ByteLevelEncoder(), PieceEncoder()
    )
    with_stats = alignment.with_sizes(aligned).withColumn(
        "groups_sha256", alignment.groups_digest()
    )
    with_support = alignment.with_link_support(
        with_stats, alignment.link_counts(aligned)
    )
    metrics = with_support.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )
    return alignment.materialize_in_small_batches(metrics, "alignment-figures")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, the minimum id in its group, and whether it has that id."""
    return embedding_duplicates.group_duplicate_embeddings(
        read(spark, data_dir, "embeddings")
    )


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 matching documents for each benchmark item."""
    return search.rank_documents(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )
