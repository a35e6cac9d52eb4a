import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from tests.llm.corpora import (
    create_documents_df,
    edge_case_rows,
    prose,
    collect_row_counts,
)
from wardstar.llm import golay
from wardstar.llm.linking import label_components
from wardstar.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    link_fingerprints,
)


def reference_fingerprint(text):
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    bits = sum(
        1 << n for n in range(64) if 2 * sum(h >> n & 1 for h in hashes) > len(hashes)
    )
    return bits - (bits >> 63 << 64)


def brute_force(fingerprints, max_distance=3):
    """Compute the expected (doc_id, fingerprint, component_id) rows by all-pairs comparison."""
    values = np.array([value for _, value in fingerprints], np.int64).view(np.uint64)
    adjacency = np.bitwise_count(values[:, None] ^ values) <= max_distance
    labels, prev_labels = np.arange(len(fingerprints)), None
    while not np.array_equal(labels, prev_labels):
        labels, prev_labels = (
            np.where(adjacency, labels, len(fingerprints)).min(
                axis=1, initial=len(fingerprints)
            ),
            labels,
        )
    min_id_by_label = {}
    for (doc_id, _), label in zip(fingerprints, labels):
        if doc_id is not None:
            min_id_by_label[label] = min(doc_id, min_id_by_label.get(label, doc_id))
    return Counter(
        (*row, min_id_by_label.get(label)) for row, label in zip(fingerprints, labels)
    )


def test_fingerprints_within_hamming_distance_three_share_a_key():
    masks = [
        sum(1 << bit for bit in bits)
        for n in range(4)
        for bits in combinations(range(64), n)
    ]
    errors = np.array(masks, np.uint64).view(np.int64)
    fingerprints = np.random.default_rng(0).integers(-(2**63), 2**63, len(errors))
    original_keys, perturbed_keys = (
        rows << 44 | keys
        for rows, keys in map(
            golay.fingerprint_keys, (fingerprints, fingerprints ^ errors)
        )
    )
    assert len(np.unique(np.intersect1d(original_keys, perturbed_keys) >> 44)) == len(
        errors
    )


def test_random_fingerprints_have_few_key_collisions():
    _, keys = golay.fingerprint_keys(
        np.random.default_rng(1).integers(-(2**63), 2**63, 20_000)
    )
    assert len(keys) < 40 * 20_000
    assert len(keys) - len(np.unique(keys)) < 100


@pytest.mark.parametrize(("max_distance", "tile_rows"), [(3, 100), (1, 4096)])
def test_matches_brute_force_on_chains_and_skewed_buckets(
    spark, as_if_large, max_distance, tile_rows
):
    rng = random.Random(2)
    values = [rng.getrandbits(63)]
    for _ in range(300):
        values.append(
            values[-1]
            ^ sum(1 << bit for bit in rng.sample(range(63), rng.randint(1, 4)))
        )
    values += [rng.getrandbits(23) << 23 for _ in range(1200)]
    rng.shuffle(values)
    fingerprints = list(enumerate(values))
    fingerprints_df = spark.createDataFrame(
        [(n, 0, v) for n, v in fingerprints], ["doc_id", "text_key", "fingerprint"]
    )
    components_df = link_fingerprints(fingerprints_df, max_distance, tile_rows)
    assert collect_row_counts(
        components_df, "doc_id", "fingerprint", "component_id"
    ) == brute_force(fingerprints, max_distance)


def test_connected_components_span_tasks(spark):
    vertices = random.Random(3).sample(range(-200, 200), 400)
    chains = [vertices[:300], vertices[300:]]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])] + [
        (5000, 5000)
    ]
    roots = dict(
        label_components(spark.createDataFrame(edges, ["a", "b"]), 60).collect()
    )
    assert set(roots) == set(vertices)
    for chain in chains:
        (root,) = {roots[vertex] for vertex in chain}
        assert root in chain


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_handles_edge_cases_and_empty_input(spark, rows):
    article = prose("article", 3000)
    rows = rows and [
        *rows,
        (20, article),
        (21, article.upper() + " More"),
        (22, "Two words"),
    ]
    docs_df = create_documents_df(spark, rows)
    expected = brute_force([(row[0], reference_fingerprint(row[1])) for row in rows])
    actual = collect_row_counts(
        find_near_duplicates(docs_df), "doc_id", "fingerprint", "component_id"
    )
    assert actual == expected
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    expected_ids = [1, None, 4, 6, 6, -(2**63), 2**63 - 1, 7, 20, 22] if rows else []
    assert Counter(row.doc_id for row in deduped_df.collect()) == Counter(expected_ids)
