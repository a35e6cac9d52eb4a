import random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    prose,
    collect_row_counts,
)
from tests.support import LARGE_DATA_CONF, settings
from wardstar.llm import toxicity
from wardstar.llm.compression import encode_word_cells, train_dictionary
from wardstar.llm.toxicity import best_threshold, train_toxicity_model

# Synthetic insults that are toxic only according to the labels in these tests.
INSULTS = ["grolk", "snarfwit", "bletch", "drüppel", "zib", "muckspindle"]


def insulting(seed, words):
    rng = random.Random(seed)
    tokens = prose(seed, words).split()
    for _ in range(2 + words // 60):
        tokens.insert(rng.randrange(words), rng.choice(INSULTS))
    return " ".join(tokens)


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, (prose if n % 5 else insulting)(n, 20 + n % 200)) for n in range(100, 900)
    ]
    labels = [(n, int(n % 5 == 0)) for n, _ in rows]
    labels += [
        (None, 1),
        (1, None),
        (2, 1),
        (3, 0),
        (5, 0),
        (5, 0),
        (6, 0),
        (100, 0),
        (99, 1),
    ]
    documents_df = create_documents_df(spark, rows + edge_case_rows())
    return train_toxicity_model(
        documents_df, create_labels_df(spark, labels), rows_per_class=400
    )


def test_classifies_unseen_documents(spark, model):
    rows = [
        (n, (prose if n % 2 else insulting)(n, n % 300 + 5)) for n in range(1000, 1200)
    ]
    rows += [
        (1200, f"{prose('calm', 50_000)} {insulting('end', 300)}"),
        (1201, prose("calm", 50_000)),
        (1202, "You “DRÜPPEL”, you Snarfwit!"),
    ]
    documents_df = create_documents_df(spark, rows)
    assert set(
        collect_row_counts(model.classify(documents_df), "doc_id", "predicted")
    ) == {(n, 1 - n % 2) for n, _ in rows}
    filtered_df = model.drop_toxic(documents_df)
    assert filtered_df.dtypes == documents_df.dtypes
    assert set(collect_row_counts(filtered_df, "doc_id")) == {
        (n,) for n, _ in rows if n % 2
    }


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_edge_case_and_empty_inputs_are_not_toxic(spark, model, rows):
    scores = [
        row.score for row in model.classify(create_documents_df(spark, rows)).collect()
    ]
    assert len(scores) == len(rows) and all(0 <= score < 0.7 for score in scores)


@pytest.mark.parametrize(
    "marks", [[], [(1, 1), (2, 1)]], ids=["no labels", "one class"]
)
def test_scores_are_zero_unless_trained_on_both_classes(spark, marks):
    documents_df = create_documents_df(
        spark, [(1, insulting(1, 50)), (2, insulting(2, 50))]
    )
    untrained_model = train_toxicity_model(documents_df, create_labels_df(spark, marks))
    assert collect_row_counts(untrained_model.classify(documents_df), "score") == {
        (0.0,): 2
    }


def test_threshold_calibration_counts_each_labelled_text_once(spark):
    rows = [(n, (prose if n % 5 else insulting)(n, 40)) for n in range(600)]
    duplicates = [(n, rows[1][1]) for n in range(1000, 1300)]
    labels = [(n, int(n % 5 == 0)) for n in range(500)] + [
        (n, 0) for n, _ in duplicates
    ]
    inputs = create_documents_df(spark, rows + duplicates), create_labels_df(
        spark, labels
    )
    with patch.object(
        toxicity, "best_threshold", wraps=best_threshold
    ) as threshold_spy:
        trained_model = train_toxicity_model(*inputs, rows_per_class=30)
    _, is_toxic, counts = threshold_spy.call_args.args
    assert (counts[is_toxic].sum(), counts[~is_toxic].sum()) == (100, 400)
    with settings(spark, LARGE_DATA_CONF):
        assert train_toxicity_model(*inputs, rows_per_class=30) == trained_model


def test_training_sample_excludes_orphan_labels(spark):
    documents_df = create_documents_df(
        spark, [(n, (prose if n % 2 else insulting)(n, 40)) for n in range(80)]
    )
    labels_df = create_labels_df(spark, [(n, 1 - n % 2) for n in range(20_000)])
    trained_model = train_toxicity_model(documents_df, labels_df, rows_per_class=40)
    assert set(
        collect_row_counts(trained_model.drop_toxic(documents_df), "doc_id")
    ) == {(n,) for n in range(1, 80, 2)}


@pytest.mark.parametrize(
    "exact, near", [(300, 0), (200, 200)], ids=["exact", "exact and near"]
)
def test_duplicates_of_long_document_do_not_displace_toxic_words(spark, exact, near):
    rows = [(n, (prose if n % 5 else insulting)(n, 60)) for n in range(400)]
    # A synthetic document of 10,000 words that appear in no other text.
    long_text = " ".join(f"r{n}" for n in range(10_000))
    duplicates = list(
        enumerate(
            [long_text] * exact + [f"{long_text} end{n}" for n in range(near)], 1000
        )
    )
    labels = [(n, int(n % 5 == 0)) for n, _ in rows] + [(n, 1) for n, _ in duplicates]
    trained_model = train_toxicity_model(
        create_documents_df(spark, rows + duplicates), create_labels_df(spark, labels)
    )
    holdout_rows = [
        (n, (prose if n % 2 else insulting)(n, 60)) for n in range(2000, 2100)
    ]
    filtered_df = trained_model.drop_toxic(create_documents_df(spark, holdout_rows))
    assert set(collect_row_counts(filtered_df, "doc_id")) == {
        (n,) for n, _ in holdout_rows if n % 2
    }


def test_exact_duplicates_do_not_change_model(spark):
    rows = [(n, (prose if n % 5 else insulting)(n, 40)) for n in range(200)]
    duplicates = [(n, rows[0][1]) for n in range(1000, 3000, 5)]
    labels_df = create_labels_df(
        spark, [(n, int(n % 5 == 0)) for n, _ in rows + duplicates]
    )
    baseline_model, model_with_duplicates = (
        train_toxicity_model(
            create_documents_df(spark, training_rows), labels_df, rows_per_class=40
        )
        for training_rows in (rows, rows + duplicates)
    )
    assert model_with_duplicates == baseline_model


def test_learns_every_word_of_large_toxic_vocabulary(spark):
    # Each synthetic insult appears in three documents of its own.
    insults = [f"zib{n}" for n in range(5000)]
    toxic_texts = [f"{word} {word}x{n}" for word in insults for n in range(3)]
    rows = list(enumerate(toxic_texts + [f"calm{n}" for n in range(len(toxic_texts))]))
    labels_df = create_labels_df(
        spark, [(n, int(n < len(toxic_texts))) for n, _ in rows]
    )
    trained_model = train_toxicity_model(
        create_documents_df(spark, rows), labels_df, rows_per_class=len(toxic_texts)
    )
    cells, _ = encode_word_cells(pa.array(insults))
    assert sum(
        cell.tobytes() in trained_model.dictionaries.toxic for cell in cells
    ) == len(insults)


def test_repeated_passages_do_not_displace_rare_dictionary_words():
    (repeated_cells, _), (rare_cells, _) = encode_word_cells(
        pa.array([prose("repeated", 8)])
    ), encode_word_cells(pa.array(INSULTS))
    dictionary = train_dictionary([repeated_cells] * 500 + [rare_cells] * 2)
    assert sum(cell.tobytes() in dictionary for cell in rare_cells) == len(INSULTS)


def test_threshold_increases_with_false_positive_weight():
    evidence = np.array([0, 0, 2, 3, 5, 9.0])
    is_toxic = np.array([0, 1, 1, 0, 1, 1], bool)
    assert best_threshold(evidence, is_toxic, np.ones(6)) == 1
    assert best_threshold(evidence, is_toxic, np.where(is_toxic, 1, 10)) == 4
