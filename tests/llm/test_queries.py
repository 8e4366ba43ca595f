"""End-to-end tests of the queries and corpus pipeline on sample, empty and synthetic tables."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from fleetcarbon.llm import queries
from fleetcarbon.llm.__main__ import main
from fleetcarbon.llm.scratch import working_tables
from fleetcarbon.llm.tables import read_table
from fleetcarbon.session import SHUFFLE_PARTITIONS
from tests.compare import assert_same_rows, run_duckdb_sql
from tests.llm.corpus import (
    BLANK_TEXTS,
    to_multiset,
    documents,
    replace_words,
    insulting,
    prose,
)


@pytest.fixture(scope="module")
def no_rows(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no_rows")
    for name in ("documents", "pages", "labels", "benchmark"):
        schema = pq.read_schema(
            Path(os.environ["TEST_DATA_DIR"], "sf0.001", f"{name}.parquet")
        )
        pq.write_table(schema.empty_table(), data_dir / f"{name}.parquet")
    return str(data_dir)


@pytest.mark.parametrize(
    "query", [query for query in queries.QUERIES if queries.get_reference_sql(query)]
)
def test_query_matches_reference_sql(spark, small_city, query):
    assert_same_rows(
        query(spark, small_city),
        run_duckdb_sql(small_city, queries.get_reference_sql(query)),
    )


@pytest.mark.parametrize("query", [*queries.QUERIES, corpus_pipeline.run])
def test_empty_tables_return_no_rows(spark, no_rows, query):
    assert query(spark, no_rows).collect() == []


def test_language_identification_accuracy_on_held_out_documents(spark, city):
    predictions_df = queries.language_predictions(spark, city).join(
        read_table(spark, city, "documents"), "doc_id"
    )
    is_correct = [
        row.lang == row.lang_pred for row in predictions_df.collect() if row.held_out
    ]
    assert sum(is_correct) > 0.97 * len(is_correct) > 250


def test_toxicity_precision_and_recall_on_held_out_documents(spark):
    data_dir = str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))
    rows = (
        queries.toxicity_scores(spark, data_dir)
        .join(read_table(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    predicted_ids, toxic_ids = (
        {row.doc_id for row in rows if row.held_out and row[name]}
        for name in ("predicted", "toxic")
    )
    assert len(predicted_ids & toxic_ids) > 0.95 * len(predicted_ids) > 50
    # The recall threshold is lower because about 1 in 14 toxic labels is on junk text with no insults left.
    assert len(predicted_ids & toxic_ids) > 0.88 * len(toxic_ids)


def test_cli_saves_quality_verdicts_matching_labels(spark, city, tmp_path):
    main(
        [
            "quality_verdicts",
            city,
            "--save",
            str(tmp_path / "verdicts"),
            "--out-dir",
            str(tmp_path / "ledger"),
        ]
    )
    verdicts = (
        spark.read.parquet(str(tmp_path / "verdicts"))
        .join(read_table(spark, city, "labels"), "doc_id")
        .collect()
    )
    assert sum(row.kept == bool(row.quality) for row in verdicts) > 0.95 * len(verdicts)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    training_texts = [
        insulting(seed, 80) if seed % 5 == 0 else prose(seed, 80) for seed in range(200)
    ]
    benchmark_text = prose("item", 20)
    tables = {
        "documents": {
            "doc_id": range(200),
            "text": training_texts,
            "lang": ["north"] * 200,
        },
        "labels": {
            "doc_id": range(200),
            "quality": [1] * 200,
            "toxic": [int(seed % 5 == 0) for seed in range(200)],
        },
        "benchmark": {"item_id": [1], "text": [benchmark_text]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), tmp_path / f"{name}.parquet")
    clean = [
        *((doc_id, prose(-doc_id, 100)) for doc_id in range(1, 40)),
        (None, prose("long", 30_000)),
    ]
    blank = list(enumerate(BLANK_TEXTS, 50))
    toxic = [(60, insulting(-1, 100))]
    duplicates = [clean[0], (70, replace_words(clean[1][1], [50]))]
    contaminated = [(80, f"{prose('host', 90)} {benchmark_text}")]

    docs_df = documents(spark, clean + blank + toxic + duplicates + contaminated)
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        stage_outputs.append(docs_df := spark.read.parquet(str(tmp_path / name)))
    *filtered_dfs, mixed_df, packed_df = stage_outputs
    for output_df, remaining_bad_rows in zip(
        filtered_dfs, [duplicates + contaminated, contaminated, []]
    ):
        assert to_multiset(output_df) == to_multiset(
            documents(spark, clean + blank + remaining_bad_rows)
        )
    assert to_multiset(mixed_df) < to_multiset(documents(spark, clean))
    assert mixed_df.count() > len(clean) / 2
    assert to_multiset(packed_df.select("doc_id")) == to_multiset(
        mixed_df.select("doc_id")
    )


def test_shuffle_partitions_scale_with_corpus_size(unsized, small_city):
    read_table(unsized, small_city, "documents")
    assert int(unsized.conf.get(SHUFFLE_PARTITIONS)) > 1000


def test_working_tables_are_deleted_on_context_exit(spark):
    with working_tables(spark) as materialize:
        files = [
            Path(uri.removeprefix("file:"))
            for uri in materialize(spark.range(3)).inputFiles()
        ]
        assert files and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
