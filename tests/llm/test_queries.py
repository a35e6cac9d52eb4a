"""Integration tests for the corpus queries and pipeline, using the stored input tables."""

from collections import Counter

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    prose,
    collect_row_counts,
)
from wardstar.definitions import sql_definition
from wardstar.llm import queries, recipe
from wardstar.llm.kmeans_tree import unit_vectors
from wardstar.scratch import materialize
from wardstar.sources.inputs import input_path, read_input

QUERIES_WITH_SQL = [
    "deduplicated_lines",
    "url_verdicts",
    "exact_duplicate_groups",
    "deduplicated_passages",
]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(spark, medium_data, name):
    conn = duckdb.connect()
    for table in ("documents", "pages"):
        conn.read_parquet(input_path(medium_data, table)).create_view(table)
    expected = conn.sql(sql_definition(name))
    result_df = getattr(queries, name)(spark, medium_data)
    assert collect_row_counts(result_df, *expected.columns) == Counter(
        expected.fetchall()
    )


def test_nearest_neighbours_meet_recall_target(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    table = pq.read_table(input_path(data_dir, "embeddings"))
    ids = table["vec_id"].to_numpy()
    normalized = unit_vectors(np.array(table["embedding"].to_pylist()))
    expected = {
        (ids[query_index], neighbour_id)
        for query_index in np.flatnonzero(ids % 50 == 0)
        for neighbour_id in ids[np.argsort(-normalized @ normalized[query_index])[1:6]]
    }
    actual = set(
        collect_row_counts(
            queries.similar_embeddings(spark, data_dir), "query_id", "vec_id"
        )
    )
    assert len(actual) == len(expected) and len(actual & expected) >= 0.95 * len(
        expected
    )


def test_toxicity_model_meets_holdout_recall_and_precision_targets(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    holdout_df = queries.toxicity_scores(spark, data_dir).where("held_out")
    confusion_matrix = collect_row_counts(
        holdout_df.join(read_input(spark, data_dir, "labels"), "doc_id"),
        "toxic",
        "predicted",
    )
    assert confusion_matrix[1, 1] >= 0.85 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[1, 1] >= 0.93 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )


def test_holdout_labels_do_not_leak_into_training(spark, small_data, tmp_path):
    labels_df = read_input(spark, small_data, "labels")
    flipped_label = labels_df.toxic.bitwiseXOR(recipe.is_holdout().cast("int"))
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        input_path(tmp_path, "labels")
    )
    docs_df = read_input(spark, small_data, "documents")
    assert recipe.toxicity_model(docs_df, tmp_path) == recipe.toxicity_model(
        docs_df, small_data
    )


def test_toxicity_stage_is_independent_of_doc_ids(spark, medium_data):
    docs_df = read_input(spark, medium_data, "documents")
    renumbered_df = docs_df.withColumn("doc_id", docs_df.doc_id + 1)
    original_result, renumbered_result = (
        collect_row_counts(corpus_pipeline.toxicity(spark, df, medium_data), "text")
        for df in (docs_df, renumbered_df)
    )
    assert renumbered_result == original_result < collect_row_counts(docs_df, "text")


@pytest.fixture
def with_near_copies(spark, medium_data, tmp_path) -> str:
    """Copy the documents and labels tables, add a near-duplicate pair and return the directory.

    The pair is needed because all existing near-duplicates differ by more than three SimHash bits.
    """
    docs_df = read_input(spark, medium_data, "documents")
    article = prose("article", 3000)
    near_duplicates = [
        (-2, article, "en", "src0", 0),
        (-1, f"{article} more", "en", "src0", 0),
    ]
    docs_df = docs_df.union(spark.createDataFrame(near_duplicates, docs_df.schema))
    docs_df.write.parquet(input_path(tmp_path, "documents"))
    read_input(spark, medium_data, "labels").write.parquet(
        input_path(tmp_path, "labels")
    )
    return str(tmp_path)


def test_each_pipeline_stage_takes_effect(spark, with_near_copies):
    stage_df = docs_df = read_input(spark, with_near_copies, "documents")
    stage_rows = [collect_row_counts(docs_df, *docs_df.columns)]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_df = materialize(stage(spark, stage_df, with_near_copies))
        assert stage_df.dtypes == docs_df.dtypes
        stage_rows.append(collect_row_counts(stage_df, *docs_df.columns))
        assert set(stage_rows[-1]) < set(stage_rows[-2])
    _, non_toxic, exact_deduped, near_deduped, mixed = stage_rows
    assert [row[0] for row in exact_deduped - near_deduped] == [-1]
    assert sorted(row[1] for row in exact_deduped.elements()) == sorted(
        {row[1] for row in non_toxic}
    )
    assert 1 < max(mixed.values()) <= 3
    first_pieces_df = corpus_pipeline.run(spark, with_near_copies).where("start = 0")
    assert collect_row_counts(first_pieces_df, "doc_id") == Counter(
        row[:1] for row in mixed.elements()
    )


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_pipeline_handles_edge_cases_and_empty_input(spark, tmp_path, rows):
    create_documents_df(spark, rows).write.parquet(input_path(tmp_path, "documents"))
    labels_df = spark.createDataFrame(
        [(row[0], None) for row in rows], "doc_id long, toxic int"
    )
    labels_df.write.parquet(input_path(tmp_path, "labels"))
    packed_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, str(tmp_path)).collect()
    }
    assert packed_ids <= {row[0] for row in rows} and bool(packed_ids) == bool(rows)
