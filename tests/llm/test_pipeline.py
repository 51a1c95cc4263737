"""Tests for each corpus pipeline stage using injected cases. All texts are synthetic."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import make_edge_case_documents, prose, table
from tillwatch.llm.corpus import stored
from tillwatch.llm.queries import read
from tillwatch.runtime import get_shared_dir

ITEM, PASSAGE = prose(900, 30), prose(901, 60)
OPENING, ENDING = prose(910, 25), prose(911, 15)
CLEAN_DOCS = {n: prose(100 + n, 40 + n) for n in range(150) if n % 3}
LOW_QUALITY_DOCS = {
    n: prose(100 + n, 40 + n).upper().replace(" ", "!! ") for n in range(0, 150, 3)
}
INJECTED_DOCS = {
    200: CLEAN_DOCS[1],
    201: f"{prose(902, 50)} {PASSAGE}",
    202: f"{PASSAGE} {prose(903, 50)}",
    203: f"{prose(904, 50)} {ITEM} {prose(905, 20)}",
    204: f"{prose(907, 50)} {OPENING}",
    205: f"{OPENING} {ENDING} {prose(908, 50)}",
}


def write_input_tables(spark, data_dir, rows):
    docs = table(spark, rows).withColumns(
        {
            "lang": F.lit("xx"),
            "source": (F.col("doc_id") % 4).cast("string"),
            "n_chars": F.length("text").cast("long"),
        }
    )
    docs.write.parquet(f"{data_dir}/documents.parquet")
    labels = [(n, int(n in CLEAN_DOCS)) for n in range(150)]
    table(spark, labels, "doc_id long, quality int").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    items = [(1, ITEM), (2, f"{OPENING} {ENDING}")]
    table(spark, items, "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )


def test_each_stage_removes_targeted_cases_and_preserves_clean_docs(spark, tmp_path):
    data_dir = str(tmp_path)
    write_input_tables(
        spark,
        data_dir,
        [
            *(CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS).items(),
            *make_edge_case_documents(1000, 3000),
        ],
    )
    deduplicated = {
        n: text for n, text in (CLEAN_DOCS | INJECTED_DOCS).items() if n != 200
    }
    trimmed = deduplicated | {
        202: f" {prose(903, 50)}",
        205: f" {ENDING} {prose(908, 50)}",
    }
    expected = [
        CLEAN_DOCS | INJECTED_DOCS,
        deduplicated,
        trimmed,
        {n: text for n, text in trimmed.items() if n < 203},
    ]

    docs = original = read(spark, data_dir, "documents")
    for (name, stage), texts in zip(corpus_pipeline.STAGES, expected):
        docs = stored(stage(spark, docs, data_dir), name)
        rows = docs.filter("doc_id < 1000").collect()
        assert docs.dtypes == original.dtypes and all(
            row.n_chars == len(row.text) for row in rows
        )
        assert {row.doc_id: row.text for row in rows} == texts and len(rows) == len(
            texts
        ), name

    mixed_df = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    word_counts = dict(mixed_df.groupBy("source").sum("n_words").collect())
    assert word_counts["1"] / word_counts["0"] == pytest.approx(2, rel=0.01)


def test_each_stage_handles_edge_cases_as_documented(spark, tmp_path):
    edge_cases = [
        *make_edge_case_documents(1000, 3000),
        (None, f"{PASSAGE}!"),
        (None, ITEM),
    ]
    data_dir = str(tmp_path)
    write_input_tables(
        spark,
        data_dir,
        [*(CLEAN_DOCS | LOW_QUALITY_DOCS).items(), (201, PASSAGE), *edge_cases],
    )
    docs = read(spark, data_dir, "documents")
    stages = dict(corpus_pipeline.STAGES)
    duplicate_row = (1050, prose(2, 60))
    blank_rows = [row for row in edge_cases if not (row[1] or "").split()]

    def run_stage(name: str) -> Counter:
        result_df = stages[name](spark, docs, data_dir).filter(
            "doc_id IS NULL OR doc_id >= 1000"
        )
        return Counter(map(tuple, result_df.select("doc_id", "text").collect()))

    accepted = run_stage("quality")
    assert (
        accepted <= Counter(edge_cases)
        and accepted[duplicate_row] == 2
        and accepted[None, prose(5, 50)] == 1
    )
    assert accepted[1000, None] == accepted[1001, ""] == accepted[None, None]
    assert run_stage("near_duplicates") == Counter(edge_cases) - Counter(
        [duplicate_row, *blank_rows[1:]]
    )
    replaced = Counter([(None, f"{PASSAGE}!"), (1006, "z" * 300), edge_cases[4]])
    assert (
        run_stage("repeats")
        == Counter(
            [*edge_cases, (None, "!"), (1006, "z"), (1004, edge_cases[4][1][:17])]
        )
        - replaced
    )
    assert run_stage("decontamination") == Counter(edge_cases[:-1])
    mixed_df = stages["mixing"](spark, docs, data_dir)
    assert (
        mixed_df.filter("source IS NULL").count() > 0
        and mixed_df.filter("n_words = 0").count() == 0
    )


def test_empty_corpus_returns_empty_mixture_and_cleans_up_intermediate_tables(
    spark, tmp_path
):
    write_input_tables(spark, tmp_path, [])
    shared_dir = Path(get_shared_dir(spark))
    existing_paths = set(shared_dir.iterdir())
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
    assert [
        path.name.split("-")[0] for path in set(shared_dir.iterdir()) - existing_paths
    ] == ["mixing"]
