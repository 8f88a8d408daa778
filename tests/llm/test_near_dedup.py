"""Tests for near-duplicate clustering, checked against all-pairs edit similarity."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    documents,
    make_numbered_docs,
    make_prose,
    with_conflicting_columns,
    words,
)
from tillbook.llm import linking
from tillbook.llm.components import connected_components
from tillbook.llm.near_dedup import drop_near_duplicates, find_near_duplicate_clusters
from tillbook.llm.order_minhash import OrderMinHash, banded_edit_distance
from tillbook.sources.scratch import Scratch

SEQUENCES = st.lists(st.integers(1, 4), min_size=1, max_size=25)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_item != right_item),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def brute_force_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def brute_force_clusters(texts):
    tokenized = [text.lower().split() for text in texts]
    shingles = [
        [tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, 1))]
        for tokens in tokenized
    ]

    def is_similar(left, right):
        max_length = max(len(left), len(right))
        is_candidate = 2 * len(set(left) & set(right)) >= len(set(left))
        return is_candidate and 5 * edit_distance(left, right) <= max_length

    pairs = combinations(range(len(texts)), 2)
    edges = [(a, b) for a, b in pairs if is_similar(shingles[a], shingles[b])]
    return brute_force_components(range(len(texts)), edges)


def apply_random_edits(tokens, n_edits, rng):
    tokens = list(tokens)
    for _ in range(n_edits):
        pos = rng.randrange(len(tokens))
        tokens[pos : pos + rng.randint(0, 1)] = words(rng.randint(0, 1), rng.random())
    return tokens


def test_clusters_match_brute_force(either_plan, monkeypatch):
    monkeypatch.setattr(linking, "FIRST_PIVOTS", 1)
    rng, tokenized = random.Random(3), []
    for seed in range(8):
        variants = [words(rng.randint(50, 90), seed)]
        for _ in range(9):
            variants.append(
                apply_random_edits(rng.choice(variants), rng.randint(0, 5), rng)
            )
        tokenized += variants
    tokenized += [
        words(60, "licence") + words(rng.randint(1, 40), f"own {n}") for n in range(25)
    ]
    rng.shuffle(tokenized)
    texts = list(map(" ".join, tokenized))
    actual = find_near_duplicate_clusters(
        make_numbered_docs(either_plan, texts)
    ).collect()
    expected = brute_force_clusters(texts)
    assert {row.doc_id: row.class_id for row in actual} == expected
    assert 10 < len(set(expected.values())) < 60
    for row in actual:
        assert row.kept == (row.doc_id == row.class_id)
        assert row.class_size == list(expected.values()).count(row.class_id)


def test_keeps_one_unmodified_row_per_cluster(at_scale):
    text = make_prose(100, "text")
    long_text = make_prose(30_000, "long")
    halves_swapped = "\n".join(text.split("\n")[5:] + text.split("\n")[:5])
    rows = [
        *[
            (5, text),
            (5, text),
            (6, text.upper().replace("\n", "  ")),
            (None, text + " more"),
        ],
        *[
            (7, halves_swapped),
            (7, make_prose(60, "same id")),
            (None, make_prose(60, "no id")),
        ],
        *[
            (8, None, None, None),
            (9, ""),
            (10, "two words"),
            (11, "two words"),
            (12, "two others"),
        ],
        *[(13, long_text), (14, "preface " + long_text[:90_000] + long_text[91_000:])],
    ]
    docs = with_conflicting_columns(documents(at_scale, rows))
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    deduped_rows = deduped_df.collect()
    assert sorted(row.doc_id or 0 for row in deduped_rows) == [
        0,
        5,
        7,
        7,
        8,
        10,
        12,
        13,
    ]
    assert set(deduped_rows) <= set(docs.collect())


def test_empty_table_has_no_clusters(spark):
    assert find_near_duplicate_clusters(make_numbered_docs(spark, [])).collect() == []


def test_sketches_are_sensitive_to_order_and_repetition():
    minhash = OrderMinHash(bands=400)
    lines = [" ".join(words(200, n)) for n in range(8)]
    texts = [
        " ".join(variant)
        for variant in (lines, lines + ["end"], lines[::-1], lines + lines)
    ]
    original, *variant_sketches = minhash.sketches(
        list(minhash.shingles(pa.array(texts)))
    )
    extended, reordered, doubled = (
        (original == sketch).mean() for sketch in variant_sketches
    )
    assert extended > 0.95 and reordered < 0.05 and doubled < 0.15


@settings(deadline=None, max_examples=300)
@given(SEQUENCES, SEQUENCES, st.integers(0, 12), st.sampled_from([0.3, 0.5, 0.8]))
def test_banded_edit_distance_is_exact_within_band(left, right, slack, threshold):
    shorter, longer = (
        np.array(seq, np.uint64) for seq in sorted((left, right), key=len)
    )
    exact = edit_distance(left, right)
    banded = banded_edit_distance(shorter, longer, slack)
    assert (
        banded == exact
        if exact <= len(longer) - len(shorter) + 2 * slack
        else banded >= exact
    )
    is_similar = OrderMinHash(similarity=threshold).similar(longer, shorter)
    assert is_similar == (1 - exact / len(longer) >= threshold - 1e-12)


@pytest.mark.parametrize("links_per_shard", [60, 10_000])
def test_components_do_not_depend_on_sharding(spark, links_per_shard):
    rng = random.Random(4)
    path = [(n, n + 1) for n in range(120)]
    star = [(999, n) for n in range(200, 260)]
    edges = path + star + [tuple(rng.sample(range(-99, 0), 2)) for _ in range(50)]
    edges_df = spark.createDataFrame(edges, "a long, b long")
    labels = dict(
        connected_components(edges_df, Scratch(spark), links_per_shard).collect()
    )
    assert brute_force_components(labels, labels.items()) == brute_force_components(
        labels, edges
    )
    assert len(set(labels.values())) == len(
        set(brute_force_components(labels, edges).values())
    )
