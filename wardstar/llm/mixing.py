"""Mixing sources to target weights by balanced sampling (Deville and Tillé, 2004).

All documents in a source have the same expected number of copies. The integer part of that rate is
always taken. The cube method rounds the fractional parts to 0 or 1 while preserving the source's
word and document totals, so the mix is much closer to its targets than with Bernoulli sampling.
"""

import math
from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardstar.llm.arrays import Words
from wardstar.llm.documents import (
    ROW_KEY,
    join_decisions,
    select_keyed_texts,
    unpack_document,
)
from wardstar.llm.tasks import map_texts
from wardstar.operators.columns import require_columns, union_all
from wardstar.operators.joins import lookup_join
from wardstar.operators.ranking import with_running_totals
from wardstar.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]

# The flight phase leaves at most this many documents undecided, so all 2^n roundings can be tried.
LANDING_SIZE = 16
# Landing phase cost of being off by one document, as a fraction of the mean document word count.
DOCUMENT_PENALTY = 0.05

_UNIT_KEY = (*ROW_KEY, "source")
_TOLERANCE = 1e-9


def plan_mix(
    documents: DataFrame,
    weights: Weights,
    budget_share: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    lane_rows: int = 5_000,
) -> DataFrame:
    """Compute how many copies of each row to sample, stratified by ``source``.

    Returns ``doc_id``, ``text_key``, ``source``, ``size`` (word count, split on ASCII whitespace),
    ``source_size``, ``target``, ``copies`` and ``taken`` (word count across all copies).

    ``weights`` maps sources to weights; unlisted sources get zero. A plain sequence is instead
    assigned cyclically to the sources in code-point order; null counts as a source and sorts last.
    The budget, ``budget_share`` of all words, is split by weight. Each source is capped at
    ``max_repeats`` times its size, and the excess is redistributed. Rows with the same id, source
    and text are sampled together. A source with no words has a zero target and is never sampled.

    The result depends only on the rows and arguments, not on row order or partitioning. No
    task holds much more than ``lane_rows`` rows at once.
    """
    require_columns(documents, ["source"], "mixing")
    word_count = map_texts(
        F.col("text"), lambda texts: Words.of(texts).per_text(), "long"
    )
    texts = select_keyed_texts(documents, F.col("source").cast("string"))
    doc_sizes = materialize(texts.select(*_UNIT_KEY, word_count.alias("size")))
    targets = _compute_source_targets(doc_sizes, weights, budget_share, max_repeats)

    units = doc_sizes.groupBy(*_UNIT_KEY, "size").agg(F.count("*").alias("rows"))
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    n_buckets = F.ceil(F.col("source_rows") / lane_rows)
    unit_rates = lookup_join(
        units, targets, ["source"], null_safe=True, spread_by=ROW_KEY
    ).withColumns(
        {
            "copies": rate,
            "lanes": n_buckets,
            "lane": F.pmod(F.xxhash64(*ROW_KEY), n_buckets),
        }
    )
    max_buckets = targets.select(F.max(n_buckets)).first()[0] or 1
    rounded = _round_rates(
        unit_rates, max_buckets, max(2, lane_rows // LANDING_SIZE), seed
    )

    # Only duplicate rows, which were grouped into one sampling unit, need to be joined back.
    singletons = rounded.where("rows = 1")
    duplicates = materialize(rounded.where("rows > 1"))
    expanded = lookup_join(
        doc_sizes.select(*_UNIT_KEY), duplicates, _UNIT_KEY, null_safe=True
    )
    copies = F.col("copies").cast("int")
    return singletons.unionByName(expanded).select(
        *_UNIT_KEY,
        "size",
        "source_size",
        "target",
        copies,
        (copies * F.col("size")).alias("taken"),
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document, with all its columns, as many times as ``plan_mix`` specifies."""
    selected = materialize(
        plan.where("copies > 0").select(*_UNIT_KEY, "copies").distinct()
    )
    joined = join_decisions(documents, selected, "inner", also_by=["source"])
    return unpack_document(
        joined.select("document", F.explode(F.sequence(F.lit(1), "copies")))
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: Weights, budget_share: float, max_repeats: int
) -> DataFrame:
    """Return one row per source with its target word count.

    The number of sources is unbounded, so they aren't collected to the driver.
    """
    totals = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("source_rows")
    )
    if isinstance(weights, Mapping):
        map_args = [
            F.lit(x) for s, w in weights.items() if s is not None for x in (s, float(w))
        ]
        mapped_weight = F.try_element_at(
            F.create_map(*map_args).cast("map<string,double>"), "source"
        )
        weight = F.when(F.isnull("source"), weights.get(None)).otherwise(mapped_weight)
    else:
        totals = with_running_totals(
            totals, [F.asc_nulls_last("source")], {"place": []}
        )
        weight = F.lit([float(w) for w in weights])[(F.col("place") - 1) % len(weights)]
    sources = materialize(totals.withColumn("weight", F.coalesce(weight, F.lit(0.0))))

    # Water-filling: raise the words per unit of weight until no further source reaches its cap.
    cap = F.col("source_size") * max_repeats
    words_per_weight, prev_n_capped = 0.0, -1
    while True:
        is_capped = F.col("weight") * words_per_weight > cap
        n_capped, remaining_words, remaining_weight = sources.select(
            F.count_if(is_capped),
            F.sum("source_size") * budget_share
            - F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not remaining_weight:
            break
        words_per_weight = remaining_words / remaining_weight
        prev_n_capped = n_capped
    target = F.least(F.col("weight") * words_per_weight, cap).alias("target")
    stratum = F.xxhash64("source").alias("stratum")
    return sources.select("source", stratum, "source_size", "source_rows", target)


def _round_rates(units: DataFrame, n_buckets: int, fan_in: int, seed: int) -> DataFrame:
    """Round ``copies`` to integers within each source's hash buckets (the ``lane`` column).

    Undecided units are merged into fewer buckets on each pass, until one per source remains.
    """
    results = []
    while True:
        by_bucket = units.groupBy("source", "lane")
        balanced = materialize(
            by_bucket.applyInArrow(lambda group: _balance(group, seed), units.schema)
        )
        is_integer = F.col("copies") == F.floor("copies")
        results.append(balanced.where(is_integer))
        if n_buckets == 1:
            return union_all(results)
        n_buckets = math.ceil(n_buckets / fan_in)
        units = balanced.where(~is_integer).withColumns(
            {
                "lane": F.floor(F.col("lane") / fan_in),
                "lanes": F.ceil(F.col("lanes") / fan_in),
            }
        )


def _balance(units: pa.Table, seed: int) -> pa.Table:
    units = units.sort_by([(name, "ascending") for name in ("size", *ROW_KEY)])
    stratum, bucket, n_buckets = (
        units[name][0].as_py() for name in ("stratum", "lane", "lanes")
    )
    row_counts = units["rows"].to_numpy()
    balancing_vars = np.column_stack(
        [units["size"].to_numpy() * row_counts, row_counts]
    ).astype(float)
    probs, base_copies = np.modf(units["copies"].to_numpy())
    probs = run_flight_phase(
        probs,
        balancing_vars,
        np.random.default_rng([seed, stratum % 2**64, bucket, n_buckets]),
    )
    if n_buckets == 1:
        probs = run_landing_phase(probs, balancing_vars)
    copies_index = units.schema.get_field_index("copies")
    return units.set_column(
        copies_index, units.field(copies_index), pa.array(base_copies + probs)
    )


def run_flight_phase(
    probs: np.ndarray, balancing_vars: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round inclusion probabilities to 0 or 1 until at most ``LANDING_SIZE`` are undecided.

    Preserves their expectations and the totals of both balancing variables. For any three units,
    the cross product of the two variables is a direction that changes neither total. Many such
    triples are updated at once, each stepping forwards or backwards until a probability is 0 or 1.
    """
    probs = _snap_to_integers(probs)
    while len(undecided := np.flatnonzero(probs % 1)) > LANDING_SIZE:
        n_triples = min(len(undecided) // 3, len(undecided) - LANDING_SIZE)
        triples = undecided[-3 * n_triples :].reshape(-1, 3)
        word_counts = balancing_vars[triples, 0]
        row_counts = balancing_vars[triples, 1]
        direction = np.cross(word_counts, row_counts)
        is_collinear = ~direction.any(axis=1)
        direction[is_collinear] = np.cross(row_counts[is_collinear], [0, 0, 1])
        current = probs[triples]
        magnitude = np.abs(direction)
        with np.errstate(divide="ignore"):
            forward = (np.where(direction > 0, 1 - current, current) / magnitude).min(
                axis=1
            )
            backward = (np.where(direction > 0, current, 1 - current) / magnitude).min(
                axis=1
            )
        step = np.where(
            rng.random(n_triples) * (forward + backward) < backward, forward, -backward
        )
        probs[triples] = _snap_to_integers(current + step[:, None] * direction)
    return probs


def run_landing_phase(probs: np.ndarray, balancing_vars: np.ndarray) -> np.ndarray:
    """Round the remaining inclusion probabilities to minimize the error in the totals."""
    undecided = np.flatnonzero(probs % 1)
    if not len(undecided):
        return probs
    # Bit n of a row's index indicates whether the nth undecided unit is selected.
    errors = -probs[undecided][None] @ balancing_vars[undecided]
    for contribution in balancing_vars[undecided]:
        errors = np.vstack([errors, errors + contribution])
    n_words, n_rows = balancing_vars[undecided].sum(axis=0)
    costs = np.abs(errors) @ [1, DOCUMENT_PENALTY * max(n_words / n_rows, 1)]
    rounded = probs.copy()
    rounded[undecided] = (costs.round(6).argmin() >> np.arange(len(undecided))) & 1
    return rounded


def _snap_to_integers(probs: np.ndarray) -> np.ndarray:
    nearest = probs.round()
    return np.where(np.abs(probs - nearest) < _TOLERANCE, np.abs(nearest), probs)
