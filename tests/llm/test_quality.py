"""Tests for line filters, document quality checks and the underlying text metrics."""

import random
import re
from collections import Counter

from tests.llm.corpus import (
    documents,
    make_numbered_docs,
    make_prose,
    with_conflicting_columns,
)
from tillbook.llm.columns import WORD_PATTERN
from tillbook.llm.quality import QualityRules, evaluate_quality, keep_good_documents

ARTICLE = make_prose(100, "article")
LINES = {
    "Home | News | About us | Contact": "navigation",
    "Shop » Garden » Tools.": "navigation",
    "« Previous page": "navigation",
    "This site uses COOKIES to serve you.": "boilerplate",
    "Tous droits réservés.": "boilerplate",
    "a heading without an end": "punctuation",
    "BUY!! NOW!! CHEAP!! DEALS!!": "punctuation",
    "win$$$ big### today&&& now.": "punctuation",
    "It costs $5, or 10% less.": None,
    'She said "yes."': None,
    "A sentence ends. Then a stray word": None,
    "句子结束了。": None,
    "The privacy policy was the subject of "
    + "a long and careful debate, " * 8
    + "too.": None,
    "": None,
}


def brute_force_metrics(text):
    words = re.findall(WORD_PATTERN, text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def test_each_line_rule_removes_only_matching_lines(spark):
    docs = make_numbered_docs(spark, [f"{ARTICLE}\n{line}" for line in LINES])
    for row, rule in zip(
        evaluate_quality(docs).orderBy("doc_id").collect(), LINES.values()
    ):
        assert [name for name, n in row.removed_lines.asDict().items() if n] == [
            rule
        ] * bool(rule)
        assert row.kept and row.clean_text == (ARTICLE if rule else row.text)


def test_metrics_match_brute_force(spark):
    rng, alphabet = random.Random(6), [
        "a",
        "b",
        "#",
        "😀",
        "\xa0",
        *"   \n\n\t\r\x0b\x0c",
    ]
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 90))) for _ in range(200)]
    texts += [None, "a a a", "a a a a", make_prose(60_000, "long") + " again" * 40_000]
    for row in evaluate_quality(make_numbered_docs(spark, texts)).collect():
        actual = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        assert actual == brute_force_metrics(row.text or "")


def test_document_exactly_at_threshold_is_kept(spark):
    expected_reasons = {
        "one two three four.": None,
        "one two three.": "too_short",
        "x x x x one two three four.": None,
        "x x x x x one two three four.": "repetitive",
        "aa bb cc dd.\nno stops": None,
        "aa bb cc dd.\nno stopss": "lost_too_much",
    }
    results = evaluate_quality(
        make_numbered_docs(spark, list(expected_reasons)), QualityRules(min_words=4)
    ).collect()
    assert {row.text: row.reason for row in results} == expected_reasons
    for row in results:
        assert row.kept == (row.reason is None)
        assert row.base_failed == (row.reason in ("too_short", "repetitive"))


def test_quality_filter_modifies_only_text_column(spark):
    rows = [(1, ARTICLE + "\nMenu")] * 2 + [
        (None, ARTICLE, None, None),
        (2, None),
        (3, ""),
    ]
    filtered_df = keep_good_documents(with_conflicting_columns(documents(spark, rows)))
    expected_df = with_conflicting_columns(
        documents(spark, [(1, ARTICLE)] * 2 + rows[2:3])
    )
    assert (
        filtered_df.columns == expected_df.columns
        and filtered_df.collect() == expected_df.collect()
    )
    assert keep_good_documents(make_numbered_docs(spark, [])).collect() == []
