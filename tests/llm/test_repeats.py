"""Test passage and byte deduplication against brute force, and suffix sorting against sorted()."""

import random
import re
from collections import Counter
from itertools import groupby

import numpy as np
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
from tillbook.llm.blocks import assign_blocks
from tillbook.llm.columns import WORD_PATTERN
from tillbook.llm.substring_dedup import remove_repeated_passages
from tillbook.llm.suffix_dedup import remove_repeated_bytes
from tillbook.llm.suffix_sort import deep_shallow_sort

# A small block size spreads duplicates across blocks, and a low crowded_from threshold
# treats most shared anchors as hot keys.
TUNING_CONFIGS = [{}, {"block_bytes": 2000, "crowded_from": 4}]


def _sliding_windows(tokens, length):
    return [tokens[start : start + length] for start in range(len(tokens) - length + 1)]


def _remove_repeated_spans(tokens, repeated_starts, length):
    removed = {start + offset for start in repeated_starts for offset in range(length)}
    runs = groupby(range(len(tokens)), removed.__contains__)
    spans = [
        (indices[0], indices[-1] + 1)
        for indices in (list(g) for is_removed, g in runs if is_removed)
    ]
    return spans, [token for i, token in enumerate(tokens) if i not in removed]


def brute_force_dedup_passages(rows, length):
    tokenized = [
        (doc_id, tuple(re.findall(WORD_PATTERN, text or ""))) for doc_id, text in rows
    ]
    ranked = [
        (float("inf") if doc_id is None else doc_id, doc_id, tokens)
        for doc_id, tokens in tokenized
    ]
    min_ranks = {}
    for rank, _, tokens in ranked:
        for window in _sliding_windows(tokens, length):
            min_ranks[window] = min(min_ranks.get(window, rank), rank)
    for rank, doc_id, tokens in ranked:
        starts = [
            i
            for i, window in enumerate(_sliding_windows(tokens, length))
            if min_ranks[window] < rank
        ]
        yield doc_id, len(tokens), *_remove_repeated_spans(tokens, starts, length)


def brute_force_dedup_bytes(rows, length):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    counts = Counter(
        window
        for _, doc_bytes in encoded
        for window in _sliding_windows(doc_bytes, length)
    )
    for doc_id, doc_bytes in encoded:
        starts = [
            i
            for i, window in enumerate(_sliding_windows(doc_bytes, length))
            if counts[window] > 1
        ]
        yield doc_id, len(doc_bytes), *_remove_repeated_spans(doc_bytes, starts, length)


def assert_passages_match(docs, rows, length=13, seed=6, **tuning):
    actual = [
        (
            row.doc_id,
            row.n_words,
            list(map(tuple, row.spans)),
            re.findall(WORD_PATTERN, row.text),
        )
        for row in remove_repeated_passages(docs, length, seed, **tuning).collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_dedup_passages(rows, length), key=repr
    )


def assert_bytes_match(docs, rows, length=200, **tuning):
    actual = [
        (row.doc_id, row.n_bytes, list(map(tuple, row.spans)), list(row.kept))
        for row in remove_repeated_bytes(docs, length, **tuning).collect()
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_dedup_bytes(rows, length), key=repr
    )


@pytest.fixture(scope="module")
def patchwork():
    """Return documents with overlapping passages, plus edge cases such as nulls and duplicate IDs."""
    rng, pool = random.Random(1), words(300, "pool")
    texts = []
    for i in range(120):
        tokens = []
        for _ in range(rng.randint(1, 5)):
            start = rng.randrange(len(pool))
            tokens += pool[start : start + rng.randint(5, 60)] + words(
                rng.randint(0, 4), i
            )
        texts.append("".join(word + rng.choice("     \n\t") for word in tokens))
    long_text = make_prose(40_000, "long")
    texts += [
        long_text,
        long_text[100_000:130_000],
        "ha " * 400,
        "ha " * 14,
        "x" * 201,
        "y" * 200,
    ]
    texts += [make_prose(40, "copy")] * 30 + ["too short"] * 2 + [None, "", " \n"]
    rng.shuffle(texts)
    duplicate_text = make_prose(50, "twice")
    shared_prefix = make_prose(60, "tied")
    return [
        *enumerate(texts, -5),
        *[
            (500, duplicate_text),
            (500, duplicate_text),
            (501, shared_prefix),
            (501, shared_prefix + " more"),
        ],
        *[
            (None, texts[0]),
            (None, make_prose(50, "nameless")),
            (502, make_prose(50, "own") * 2),
        ],
    ]


@pytest.fixture(scope="module")
def two_words():
    """Return documents with a two-word vocabulary, so matches often overlap and diverge."""
    rng = random.Random(2)
    return [
        (n, " ".join(rng.choices(("a", "b"), k=rng.randint(0, 70)))) for n in range(90)
    ]


@pytest.mark.parametrize("tuning", TUNING_CONFIGS)
def test_passage_dedup_matches_brute_force(spark, patchwork, tuning):
    assert_passages_match(
        with_conflicting_columns(documents(spark, patchwork)), patchwork, **tuning
    )


@pytest.mark.parametrize("tuning", TUNING_CONFIGS)
def test_byte_dedup_matches_brute_force(spark, patchwork, tuning):
    assert_bytes_match(
        with_conflicting_columns(documents(spark, patchwork)), patchwork, **tuning
    )


@pytest.mark.parametrize("length, seed", [(13, 6), (11, 1), (10, 10)])
def test_seed_extension_finds_matches_beyond_earliest_occurrence(
    at_scale, two_words, length, seed
):
    assert_passages_match(documents(at_scale, two_words), two_words, length, seed)


def test_byte_dedup_matches_brute_force_with_long_common_prefixes(at_scale, two_words):
    assert_bytes_match(documents(at_scale, two_words), two_words, length=25)


def test_byte_dedup_matches_brute_force_on_generated_documents(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet"))
    assert_bytes_match(docs, docs.select("doc_id", "text").collect())


def test_passage_dedup_preserves_whitespace_in_remaining_text(spark):
    shared = " ".join(words(13, "shared"))
    deduped_df = remove_repeated_passages(
        make_numbered_docs(spark, [shared, f"a\tb\n{shared} c  d"])
    )
    assert sorted(deduped_df.select("doc_id", "text").collect()) == [
        (0, shared),
        (1, "a\tb\nc  d"),
    ]


@pytest.mark.parametrize("remove", [remove_repeated_passages, remove_repeated_bytes])
def test_empty_input_returns_no_rows(spark, remove):
    assert remove(make_numbered_docs(spark, [])).collect() == []


def test_large_duplicate_group_is_split_across_blocks(spark):
    texts = [make_prose(30, "copy")] * 600 + [make_prose(30, i) for i in range(600)]
    assigned_df, _ = assign_blocks(make_numbered_docs(spark, texts), block_bytes=4000)
    assert (
        max(row["count"] for row in assigned_df.groupBy("block").count().collect()) < 80
    )


def test_text_is_shuffled_once(spark, data_root):
    docs = spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet"))
    deduped_df = remove_repeated_passages(docs)
    deduped_df.collect()
    plan = (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan")[0]
    )
    assert plan.count("ReusedExchange") == 2


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.sampled_from([b"\x00" * 9, b"ab", b"\xff", b"abababab"]),
        min_size=30,
        max_size=90,
    ),
    st.integers(1, 30),
    st.sampled_from([0, 8, 16]),
)
def test_deep_shallow_sort_matches_builtin_sort(parts, depth, shallow):
    text = b"".join(parts)
    starts = np.arange(len(text) - depth + 1)
    buckets = starts // 70
    suffixes, matches_previous = deep_shallow_sort(
        np.frombuffer(text, np.uint8), starts, buckets, depth, shallow
    )
    sort_keys = [(start // 70, text[start : start + depth]) for start in suffixes]
    assert sorted(suffixes) == list(starts) and sort_keys == sorted(sort_keys)
    assert list(matches_previous) == [False] + [
        a == b for a, b in zip(sort_keys, sort_keys[1:])
    ]
