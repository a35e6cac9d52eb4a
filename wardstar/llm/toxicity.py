"""Toxicity classification by comparing compression with toxic and non-toxic dictionaries.

Two zstandard dictionaries are trained on a bounded sample of labelled documents. Dictionary
training favours frequent content, and toxic text consists mostly of non-toxic words. Each class's
documents are therefore filtered to its discriminative words before training, and the same common
words are appended to both dictionaries. Every word in the sample is evaluated, and duplicate texts
count once. The threshold is calibrated on all labelled documents. Scoring reads only the text and
requires no shuffle.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardstar.llm.arrays import group_start_indices, ragged_indices
from wardstar.llm.compression import (
    encode_word_cells,
    train_dictionary,
    compressed_window_lengths,
)
from wardstar.llm.documents import ROW_KEY, select_keyed_texts, bloom_filter_by_ids
from wardstar.llm.tasks import (
    Batches,
    Columns,
    map_batches,
    map_texts,
    split_batches_by_key,
    text_slices,
)
from wardstar.operators.columns import require_columns, union_all
from wardstar.operators.joins import lookup_join
from wardstar.scratch import materialize, scratch_scope
from wardstar.session import shuffle_partitions

# A window's two compressed lengths can differ by up to this many bytes by chance.
NOISE_BYTES = 4
# Score each text by its most toxic run of this many windows, so length doesn't dilute the score.
PASSAGE_WINDOWS = 64

FOLDS = 3
COMMON_WORDS = 256
# A discriminative word must be this many times more likely in its own class than in the other.
MIN_ODDS = 16
# Minimum log-likelihood ratio by label. Lower for the toxic class, whose examples are scarce.
MIN_SIGNIFICANCE = (12.0, 2.0)
# Minimum total weight of a word's documents. Each selected word halves its documents' weights.
MIN_NOVELTY = 1.5


class Dictionaries(NamedTuple):
    ordinary: bytes
    toxic: bytes

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return the bytes saved by the toxic dictionary on each text's most toxic passage.

        Savings are normalized by the square root of the passage length.
        """
        text_indices, (ordinary_sizes, toxic_sizes) = compressed_window_lengths(
            texts, self
        )
        cum_savings = np.append(
            0, np.cumsum(np.maximum(ordinary_sizes - toxic_sizes - NOISE_BYTES, 0))
        )
        ends = np.arange(1, len(cum_savings))
        starts = np.maximum(ends - PASSAGE_WINDOWS, group_start_indices(text_indices))
        max_savings = np.zeros(len(texts), np.int64)
        np.maximum.at(
            max_savings, text_indices, cum_savings[ends] - cum_savings[starts]
        )
        window_counts = np.bincount(text_indices, minlength=len(texts))
        return max_savings / np.sqrt(1 + np.minimum(window_counts, PASSAGE_WINDOWS))


class ToxicityModel(NamedTuple):
    """Two size-bounded dictionaries and the evidence threshold that maps to the score cutoff."""

    dictionaries: Dictionaries
    threshold: float
    cutoff: float

    def score(self, text: Column) -> Column:
        """Score toxicity from 0 to 1. Text with no evidence, including null or empty, scores 0."""
        evidence = map_texts(text, self.dictionaries.evidence, "double")
        return 1 - F.pow(F.lit(1 - self.cutoff), evidence / self.threshold)

    def classify(self, documents: DataFrame) -> DataFrame:
        """Add ``score`` and ``predicted`` (1 if the score is at least the cutoff, else 0)."""
        scored = documents.withColumn("score", self.score(F.col("text")))
        return scored.withColumn(
            "predicted", (F.col("score") >= self.cutoff).cast("int")
        )

    def drop_toxic(self, documents: DataFrame) -> DataFrame:
        """Return the rows that score below the cutoff, unchanged."""
        return documents.where(self.score(F.col("text")) < self.cutoff)


@scratch_scope()
def train_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    cutoff: float = 0.7,
    rows_per_class: int = 6_000,
) -> ToxicityModel:
    """Train on at most ``rows_per_class`` distinct texts per class, sampled by hash.

    Null ids, null labels and labels without a matching document are ignored. A text with
    conflicting ``labels.toxic`` values is treated as toxic. The threshold maximizes F1 over the
    out-of-fold scores of all distinct labelled texts, sampled or not. If either class has no
    examples, the model scores every text 0.
    """
    # Assign duplicate texts to the same fold to prevent leakage between training and scoring.
    texts = select_keyed_texts(documents).withColumn(
        "fold", F.pmod("text_key", F.lit(FOLDS)).cast("int")
    )
    doc_labels = _labelled_ids(texts, labels)
    examples = _Examples.of(_sample_labelled_texts(texts, doc_labels, rows_per_class))
    evidence_counts = _count_by_evidence(
        texts, doc_labels, [examples.train(fold) for fold in range(FOLDS)]
    )
    evidence, label, count = (
        values.to_numpy() for values in evidence_counts.toArrow().columns
    )
    return ToxicityModel(
        examples.train(), best_threshold(evidence, label == 1, count), cutoff
    )


def best_threshold(
    evidence: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> float:
    """Return the positive threshold that maximizes weighted F1, midway between adjacent values."""
    values, inverse = np.unique(np.append(evidence, 0.0), return_inverse=True)
    if len(values) == 1 or not is_toxic.any():
        return 1.0

    def sum_at_or_above(sample_weights: np.ndarray) -> np.ndarray:
        return np.cumsum(np.bincount(inverse[:-1], sample_weights, len(values))[::-1])[
            ::-1
        ]

    true_positives = sum_at_or_above(weights * is_toxic)
    predicted_positives = sum_at_or_above(weights)
    best_index = 1 + np.argmax(
        (true_positives / (predicted_positives + true_positives[0]))[1:].round(9)
    )
    return float(values[best_index - 1 : best_index + 1].mean())


def _labelled_ids(texts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per ``doc_id`` that has both a text and a ``label``."""
    require_columns(labels, ["doc_id", "toxic"], "toxicity training")
    valid_labels = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("int")
    ).dropna()
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic") != 0).cast("int").alias("label")
    )
    matched = lookup_join(texts.select("doc_id"), materialize(doc_labels), ["doc_id"])
    return materialize(matched.distinct())


def _sample_labelled_texts(
    texts: DataFrame, doc_labels: DataFrame, rows_per_class: int
) -> DataFrame:
    """Sample distinct texts per class with their ``label`` and ``fold``. Duplicates count once."""
    labelled = lookup_join(texts.select(*ROW_KEY), doc_labels, ["doc_id"]).groupBy(
        "text_key"
    )
    deduplicated = materialize(
        labelled.agg(F.min("doc_id").alias("doc_id"), F.max("label").alias("label"))
    )
    sort_keys = F.xxhash64("doc_id"), "text_key"
    sampled_keys = union_all(
        deduplicated.where(F.col("label") == label)
        .orderBy(*sort_keys)
        .limit(rows_per_class)
        for label in (0, 1)
    )
    joined = texts.join(F.broadcast(sampled_keys), list(ROW_KEY))
    partitioned = joined.repartition(shuffle_partitions(texts.sparkSession), "text_key")
    return materialize(partitioned.dropDuplicates(["text_key"]))


def _count_by_evidence(
    texts: DataFrame, doc_labels: DataFrame, fold_dictionaries: Sequence[Dictionaries]
) -> DataFrame:
    """Count distinct labelled texts by out-of-fold ``evidence`` and ``label``.

    Evidence depends only on a passage's byte and window counts, so its cardinality does not grow
    with the corpus. Texts are scored without a shuffle; only the evidence is joined with labels.
    """

    def compute_out_of_fold_evidence(
        text_batch: pa.Array, folds: pa.Array
    ) -> np.ndarray:
        result = np.zeros(len(text_batch))
        for fold, dictionaries in enumerate(fold_dictionaries):
            if (in_fold := folds.to_numpy() == fold).any():
                result[in_fold] = dictionaries.evidence(text_batch.filter(in_fold))
        return result

    evidence = map_texts(
        F.col("text"), compute_out_of_fold_evidence, "double", F.col("fold")
    )
    scored = materialize(
        bloom_filter_by_ids(texts, doc_labels).select(
            *ROW_KEY, evidence.alias("evidence")
        )
    )
    per_text = lookup_join(scored, doc_labels, ["doc_id"]).groupBy(
        "text_key", "evidence"
    )
    return (
        per_text.agg(F.max("label").alias("label")).groupBy("evidence", "label").count()
    )


class _Examples(NamedTuple):
    """Posting lists for each side's discriminative words. Raw text stays on the executors.

    Side ``2 * fold + label`` is the training subset for one class with one fold held out. Fold
    ``FOLDS`` is empty, so holding it out selects the full sample.
    """

    typical: pa.Table
    common_cells: np.ndarray

    @classmethod
    def of(cls, sample: DataFrame) -> "_Examples":
        metadata = (
            sample.select("text_key", "label", "fold").toArrow().sort_by("text_key")
        )
        keys, labels, folds = (values.to_numpy() for values in metadata.columns)
        sides = np.array(
            [
                (folds != holdout) & (labels == label)
                for holdout, label in product(range(FOLDS + 1), (0, 1))
            ]
        )
        words = _build_vocabulary(sample, keys)
        ordinary_count = F.col("counts")[2 * FOLDS]
        common_words = (
            words.where(ordinary_count > 0)
            .orderBy(ordinary_count.desc(), "checksum")
            .limit(COMMON_WORDS)
        )
        common_cells = np.array(
            common_words.select("stem", "checksum").collect(), np.int64
        )
        return cls(
            _select_discriminative_words(words, sides).toArrow().sort_by("checksum"),
            common_cells,
        )

    def train(self, holdout_fold: int = FOLDS) -> Dictionaries:
        trained = (
            train_dictionary(self._passages(2 * holdout_fold + label))
            for label in (0, 1)
        )
        return Dictionaries(
            *(content + self.common_cells.tobytes() for content in trained)
        )

    def _passages(self, side: int) -> list[np.ndarray]:
        """Return each text in ``side`` as the encoded cells of its discriminative words."""
        words = self.typical.filter(self.typical["side"].to_numpy() == side)
        cells = np.column_stack(
            [words[name].to_numpy() for name in ("stem", "checksum")]
        )
        postings = words["holders"].combine_chunks()
        text_indices = postings.flatten().to_numpy()
        word_indices = postings.value_parent_indices().to_numpy()
        order = np.argsort(text_indices, kind="stable")
        return np.split(
            cells[word_indices[order]], np.flatnonzero(np.diff(text_indices[order])) + 1
        )


def _build_vocabulary(sample: DataFrame, keys: np.ndarray) -> DataFrame:
    """Return each word's posting list and its document ``counts`` by side.

    The posting list, ``holders``, contains indices into the sorted ``keys``.
    """
    partial_postings = map_batches(
        sample,
        partial(_build_posting_lists, keys=keys),
        "stem long, checksum long, label int, fold int, holders array<int>",
    )

    def count_documents(holdout_fold: int, label: int) -> Column:
        in_subset = (F.col("fold") != holdout_fold) & (F.col("label") == label)
        return F.sum(F.when(in_subset, F.size("holders")).otherwise(0))

    counts = F.array(
        *(count_documents(*side) for side in product(range(FOLDS + 1), (0, 1)))
    ).alias("counts")
    postings = F.flatten(F.collect_list("holders")).alias("holders")
    return materialize(
        partial_postings.groupBy("stem", "checksum").agg(counts, postings)
    )


def _select_discriminative_words(words: DataFrame, sides: np.ndarray) -> DataFrame:
    """Select the words that meet the odds, significance and novelty thresholds per ``side``."""

    def compute_word_stats(side: int) -> Column:
        class_size = int(sides[side].sum())
        other_size = int(sides[side ^ 1].sum())
        class_count = F.col("counts")[side]
        other_count = F.col("counts")[side ^ 1]
        significance = class_count * float(np.log1p(other_size / max(class_size, 1)))
        meets_min_odds = class_count * other_size >= MIN_ODDS * other_count * class_size
        is_candidate = meets_min_odds & (significance >= MIN_SIGNIFICANCE[side % 2])
        stats = {
            "side": F.lit(side),
            "inside": class_count,
            "outside": other_count,
            "fits": is_candidate,
        }
        return F.struct(*(value.alias(name) for name, value in stats.items()))

    word_stats = words.select(
        "*", F.inline(F.array(*map(compute_word_stats, range(len(sides)))))
    )
    # Each text adds at most 1 to a word's novelty, so prune words with too few texts to qualify.
    candidates = word_stats.where(
        F.col("fits") & (F.col("inside") >= MIN_NOVELTY + F.col("outside"))
    )
    ranked = candidates.repartition("side").sortWithinPartitions(
        "side", (F.col("inside") / (F.col("outside") + 1)).desc(), "checksum"
    )
    schema = "side int, stem long, checksum long, holders array<int>"
    return map_batches(ranked, partial(_select_novel_words, sides=sides), schema)


def _build_posting_lists(batches: Batches, keys: np.ndarray) -> Iterator[Columns]:
    for batch in batches:
        for row_slice in text_slices(batch["text"], 2**22):
            cells, word_counts = encode_word_cells(batch["text"][row_slice])
            occurrences = pa.table(
                [*cells.T, ragged_indices(word_counts)[0]],
                names=["stem", "checksum", "row"],
            )
            postings = occurrences.group_by(
                occurrences.column_names, use_threads=False
            ).aggregate([])
            text_indices = pa.array(
                np.searchsorted(keys, batch["text_key"][row_slice].to_numpy()),
                pa.int32(),
            )
            postings = postings.append_column(
                "place", text_indices.take(postings["row"])
            )
            for name in ("label", "fold"):
                postings = postings.append_column(
                    name, batch[name][row_slice].take(postings["row"])
                )
            group_keys = ["stem", "checksum", "label", "fold"]
            posting_lists = postings.group_by(group_keys, use_threads=False).aggregate(
                [("place", "list")]
            )
            for output in posting_lists.to_batches(2**16):
                yield {
                    "holders": output["place_list"],
                    **{name: output[name] for name in group_keys},
                }


def _select_novel_words(batches: Batches, sides: np.ndarray) -> Iterator[Columns]:
    """Greedily select each side's ranked words that cover texts not covered by earlier words.

    This excludes incidental words from texts with many near-duplicates. Each selected word reduces
    the remaining novelty, so the output is bounded by sample size regardless of vocabulary size.
    """
    novelty = sides.astype(float)
    for side, words in split_batches_by_key(batches, "side"):
        selected_rows, posting_lists = [], []
        for row, (postings, other_count) in enumerate(
            zip(words["holders"], words["outside"].to_numpy())
        ):
            text_indices = postings.values.to_numpy()
            subset_indices = np.sort(text_indices[sides[side, text_indices]])
            if novelty[side, subset_indices].sum() >= MIN_NOVELTY + other_count:
                novelty[side, subset_indices] /= 2
                selected_rows.append(row)
                posting_lists.append(subset_indices)
        if selected_rows:
            selected_words = {
                name: words[name].take(selected_rows)
                for name in ("side", "stem", "checksum")
            }
            yield {"holders": posting_lists, **selected_words}
