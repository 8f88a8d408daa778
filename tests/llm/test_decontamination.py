"""Tests for benchmark overlap detection, checked against a brute-force window comparison."""

import random
from itertools import combinations

import pytest

from tests.llm.corpus import (
    documents,
    make_numbered_docs,
    make_prose,
    with_conflicting_columns,
    words,
)
from tillbook.llm import bitmaps, decontamination
from tillbook.llm.decontamination import (
    SpacedSeeds,
    drop_contaminated,
    flag_contaminated,
)

BENCHMARK_ITEM = words(13, "item")


@pytest.fixture(
    params=[0, 1, 1000], ids=["all_crowded", "repeats_crowded", "none_crowded"]
)
def any_crowding(request, monkeypatch):
    """Vary the threshold for high-frequency seeds, which must not affect results."""
    monkeypatch.setattr(decontamination, "MOST_PLACES", request.param)


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string").coalesce(1)


def brute_force_has_overlap(text, item):
    doc_words, item_words = text.split(), item.split()
    return any(
        sum(a != b for a, b in zip(doc_words[i : i + 13], item_words[j : j + 13])) <= 2
        for i in range(len(doc_words) - 12)
        for j in range(len(item_words) - 12)
    )


def test_detects_up_to_two_word_substitutions_but_not_three(spark, any_crowding):
    substitutions = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    texts = [
        " ".join(
            [
                "intro",
                *(
                    "other" if i in positions else w
                    for i, w in enumerate(BENCHMARK_ITEM)
                ),
                "end",
            ]
        )
        for positions in substitutions
    ]
    flagged_df = flag_contaminated(
        make_numbered_docs(spark, texts),
        benchmark(spark, [(7, " ".join(BENCHMARK_ITEM))]),
    )
    for row in flagged_df.collect():
        assert row.overlaps == (
            [(1, 14, 7)] if len(substitutions[row.doc_id]) <= 2 else []
        )


def test_overlaps_match_brute_force_with_saturated_bloom_filter(
    at_scale, monkeypatch, any_crowding
):
    monkeypatch.setattr(bitmaps, "WORD_BITS", 1)
    rng = random.Random(5)
    texts = [" ".join(rng.choices("abc", k=rng.randint(13, 60))) for _ in range(70)]
    items = list(enumerate(texts[:6]))
    flagged_rows = flag_contaminated(
        make_numbered_docs(at_scale, texts), benchmark(at_scale, items)
    ).collect()
    for row in flagged_rows:
        expected = {
            item_id
            for item_id, item in items
            if brute_force_has_overlap(row.text, item)
        }
        assert {overlap.item_id for overlap in row.overlaps} == expected
    assert 10 < sum(row.contaminated for row in flagged_rows) < 65


def test_handles_edge_cases_in_documents_and_benchmark(spark, any_crowding):
    item = " ".join(BENCHMARK_ITEM)
    short = " ".join(words(9, "short"))
    tiny = " ".join(words(7, "tiny"))
    items = [(1, item), (1, item), (None, short), (3, tiny), (4, None), (5, "")]
    contaminated_rows = [
        (1, "“" + ", ".join(BENCHMARK_ITEM).upper() + "”"),
        *[(2, item)] * 2,
        (None, make_prose(60_000, "long") + " " + item),
        (3, f"whole {short} short item"),
    ]
    clean_rows = [
        (3, f"changed {short[:-1]}"),
        *[(4, f"only {tiny}")] * 2,
        *[(5, None, None, None), (None, ""), (6, item[:40]), (7, item[40:])],
    ]
    docs = with_conflicting_columns(documents(spark, contaminated_rows + clean_rows))
    actual = drop_contaminated(
        docs, with_conflicting_columns(benchmark(spark, items))
    ).collect()
    assert sorted(actual, key=repr) == sorted(
        docs.collect()[len(contaminated_rows) :], key=repr
    )


def test_common_phrase_produces_no_false_candidate_pairs(spark, monkeypatch):
    phrase = words(10, "stock")
    items = [(n, " ".join(phrase + words(10, ("item", n)))) for n in range(200)]
    items.append((200, " ".join([*phrase, "briefly"])))
    clean_texts = [
        " ".join(words(5, ("a", n)) + phrase + words(5, ("b", n))) for n in range(300)
    ]
    # The common phrase is the only unchanged span long enough to form a seed.
    reworded = " ".join([*phrase, "other", "other", items[3][1].split()[12]])
    original_alignments = decontamination._alignments
    captured_dfs = []

    def capture_alignments(*dfs):
        captured_dfs.append(original_alignments(*dfs))
        return captured_dfs[0]

    monkeypatch.setattr(decontamination, "_alignments", capture_alignments)
    docs = make_numbered_docs(spark, [reworded, items[200][1], *clean_texts])
    contaminated_df = flag_contaminated(docs, benchmark(spark, items)).filter(
        "contaminated"
    )
    assert sorted(contaminated_df.select("doc_id", "overlaps.item_id").collect()) == [
        (0, [3]),
        (1, [200]),
    ]
    assert captured_dfs[0].count() == 2


def test_warns_with_counts_of_short_benchmark_items(spark, caplog):
    texts = ["-".join(words(count, count)) for count in (0, 3, 7, 8, 12, 13)]
    benchmark_df = benchmark(spark, [*enumerate(texts), (1, texts[1]), (6, None)])
    contaminated_df = flag_contaminated(
        make_numbered_docs(spark, texts), benchmark_df
    ).filter("contaminated")
    assert sorted(row.doc_id for row in contaminated_df.collect()) == [3, 4, 5]
    assert [
        message
        for name, _, message in caplog.record_tuples
        if name == decontamination.__name__
    ] == [
        "4 of 7 benchmark items have fewer than 8 words and are not searched",
        "2 of 7 benchmark items have fewer than 13 words and are found only if unchanged",
    ]


def test_empty_tables(spark):
    item = " ".join(BENCHMARK_ITEM)
    assert (
        flag_contaminated(
            make_numbered_docs(spark, []), benchmark(spark, [(1, item)])
        ).collect()
        == []
    )
    assert (
        not flag_contaminated(make_numbered_docs(spark, [item]), benchmark(spark, []))
        .first()
        .contaminated
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss"):
        SpacedSeeds(masks=("1111111",))
