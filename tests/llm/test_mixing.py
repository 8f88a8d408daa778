"""Tests for token budget allocation and sampling. Expected quotas are calculated by hand."""

import random
from collections import Counter
from dataclasses import replace

import pytest

from tests.llm.corpus import documents, make_numbered_docs, with_conflicting_columns
from tillbook.llm.mixing import Level, Mixture, mix_to_weights, plan_mixture

MIXTURE_LEVELS = (Level("lang", {"en": 3, "de": 1, "xx": 0}), Level("source"))


def corpus(spark, doc_specs):
    """Build a corpus with one document per `(lang, source, n_tokens)` tuple."""
    rows = [
        (n, "word " * n_tokens, lang, source)
        for n, (lang, source, n_tokens) in enumerate(doc_specs)
    ]
    return documents(spark, rows)


@pytest.mark.parametrize(
    "budget, expected",
    [
        pytest.param(40, [15, 15, 10], id="everyone has enough"),
        pytest.param(120, [20, 70, 30], id="a sibling makes up the shortage"),
        pytest.param(400, [20, 200, 180], id="only then the parent's sibling"),
        pytest.param(9000, [20, 200, 2000], id="the corpus runs out"),
        pytest.param(7, [3, 2, 2], id="no token is lost to rounding"),
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(spark, budget, expected):
    docs = corpus(
        spark, [("en", "a", 10), ("en", "b", 100), ("de", "c", 1000), ("xx", "d", 50)]
    )
    plan = plan_mixture(docs, Mixture(MIXTURE_LEVELS, budget_tokens=budget)).collect()
    assert {row.path[1]: row.quota for row in plan} == dict(zip("abcd", [*expected, 0]))


def test_fills_leaf_quota_with_full_epochs_then_shortest_prefix(either_plan):
    rng = random.Random(10)
    leaves = [("en", "hot")] * 900 + [("en", None)] * 250 + [(None, "rare")] * 20
    docs = corpus(either_plan, [(*leaf, rng.randint(1, 9)) for leaf in leaves])
    mixture = Mixture(MIXTURE_LEVELS, budget_share=0.7)
    sampled_rows = mix_to_weights(docs, mixture).collect()
    assert len(set(sampled_rows)) == len(sampled_rows)
    for leaf in plan_mixture(docs, mixture).collect():
        leaf_rows = [row for row in sampled_rows if [row.lang, row.source] == leaf.path]
        assert leaf.quota <= sum(row.n_tokens for row in leaf_rows) < leaf.quota + 9
        epoch_counts = Counter(row.epoch for row in leaf_rows)
        assert all(
            epoch_counts[epoch] == leaf.documents
            for epoch in range(leaf.quota // leaf.tokens)
        )
        assert max(epoch_counts) < 2


def test_sample_is_prefix_of_order_determined_only_by_seed(spark):
    docs = corpus(spark, [("en", "a", 5)] * 200)
    mixture = Mixture(MIXTURE_LEVELS, budget_tokens=250)

    def sample_ids(df, **overrides):
        return {
            row.doc_id
            for row in mix_to_weights(df, replace(mixture, **overrides)).collect()
        }

    baseline_ids = sample_ids(docs)
    assert len(baseline_ids) == 50 and baseline_ids < sample_ids(
        docs.repartition(7), budget_tokens=251
    )
    assert len(baseline_ids & sample_ids(docs, seed=1)) < 25


def test_handles_edge_case_rows(spark):
    rows = [(1, "a b")] * 2 + [
        (None, "c", None, None),
        (2, None),
        (3, ""),
        (4, "long " * 100_000),
    ]
    docs = with_conflicting_columns(documents(spark, rows))
    sampled_df = mix_to_weights(docs, Mixture(MIXTURE_LEVELS, budget_share=5))
    assert sampled_df.columns == [*docs.columns, "n_tokens"]
    assert Counter(
        (row.doc_id, row.n_tokens, row.path) for row in sampled_df.collect()
    ) == {
        (1, 2, "mine"): 4,
        (None, 1, "mine"): 2,
        (4, 100_000, "mine"): 2,
    }
    assert (
        mix_to_weights(make_numbered_docs(spark, []), Mixture(MIXTURE_LEVELS)).collect()
        == []
    )


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="negative"):
        Level("lang", {"en": -1})
