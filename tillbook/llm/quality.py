"""Quality filtering: drop failing lines, then drop documents that had too much text removed.

All rules are row-level column expressions, so there is no shuffle and no Python on the executors.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.columns import (
    WORD_PATTERN,
    let,
    evaluate_once,
    null_to_empty,
    total,
    unpack_row,
    extract_words,
)

SYMBOL_PATTERN = r"[#*$%&|<>]"
SENTENCE_END_PATTERN = r"""[.!?…؟।]["'”’»)\]]*+(?:\s|$)|[。！？]|:\s*+$"""
# Punctuation that is rare in prose: symbols and consecutive exclamation or question marks.
NOISE_PATTERN = r"[#*$%&<>{}^~]|[!?]{2}"
MENU_SEPARATOR_PATTERN = r"[|›•·]| [»>/] "
# Navigation labels matched against whole lines, and phrases that indicate site boilerplate.
MENU_LABELS = (
    "home",
    "menu",
    "search",
    "log in",
    "login",
    "sign in",
    "sign up",
    "next",
    "previous",
    "next page",
    "previous page",
    "back to top",
    "read more",
    "share",
    "skip to content",
)
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "terms of use",
    "terms of service",
    "cookie policy",
    "uses cookies",
    "use cookies",
    "accept cookies",
    "enable javascript",
    "lorem ipsum",
    "subscribe to our newsletter",
    "follow us on",
    "click here",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
)
LINE_RULES = ("navigation", "boilerplate", "punctuation")
REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the line-level and document-level quality rules."""

    # A line is a menu if the entries between its separators average at most this many characters.
    menu_entry_chars: int = 25
    # Longer lines are treated as prose even if they contain a boilerplate phrase.
    boilerplate_chars: int = 200
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_noise_percent: int = 8
    max_lost_percent: int = 40
    min_words: int = 50
    max_repeat_percent: int = 50


def _count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def _build_phrase_pattern(phrases: tuple[str, ...]) -> str:
    return "(?iu:" + ("|".join(rf"\Q{phrase}\E" for phrase in phrases) or "(?!)") + ")"


def first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the first of `LINE_RULES` that the line fails, or null if it is valid or blank."""
    length = F.length(line).cast("long")
    is_menu = line.rlike(rf"^\W*+{_build_phrase_pattern(MENU_LABELS)}\W*+$") | let(
        _count_matches(line, MENU_SEPARATOR_PATTERN),
        lambda num_separators: (num_separators >= 2)
        & (length <= (num_separators + 1) * rules.menu_entry_chars),
    )
    is_boilerplate = (length <= rules.boilerplate_chars) & line.rlike(
        _build_phrase_pattern(rules.boilerplate_phrases)
    )
    is_noisy = _count_matches(line, NOISE_PATTERN) * 100 > F.greatest(
        length * rules.max_noise_percent, F.lit(100)
    )
    return (
        F.when(~line.rlike(WORD_PATTERN), F.lit(None).cast("string"))
        .when(is_menu, "navigation")
        .when(is_boilerplate, "boilerplate")
        .when(~line.rlike(SENTENCE_END_PATTERN) | is_noisy, "punctuation")
    )


def _find_duplicates(items: Column, key_fn) -> Column:
    """Return the items whose key occurs more than once. Sorting must make equal keys adjacent."""
    return let(
        F.sort_array(items),
        lambda sorted_items: F.filter(
            sorted_items,
            lambda item, i: (key_fn(item) == key_fn(F.get(sorted_items, i - 1)))
            | (key_fn(item) == key_fn(F.get(sorted_items, i + 1))),
        ),
    )


def count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Each trigram's hash (high bits) and position (low bits) are packed into one integer. Sorting
    these finds the few candidate duplicates, and only those are compared as text.
    """

    def get_ngram(pos: Column) -> list[Column]:
        return [words[pos + offset] for offset in range(REPEAT_WINDOW)]

    def unpack_ngram(packed: Column) -> Column:
        pos = packed.bitwiseAND(0xFFFFFFFF).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(pos)).alias("text"), pos.alias("at")
        )

    packed_hashes = F.transform(
        F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW),
        lambda pos: F.shiftleft(F.xxhash64(*get_ngram(pos)), 32).bitwiseOR(pos),
    )
    candidates = F.transform(
        _find_duplicates(packed_hashes, lambda packed: F.shiftright(packed, 32)),
        unpack_ngram,
    )
    newly_covered = let(
        F.sort_array(
            _find_duplicates(candidates, lambda candidate: candidate["text"])["at"]
        ),
        lambda starts: F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        ),
    )
    return F.when(F.size(words) > REPEAT_WINDOW, total(newly_covered)).otherwise(0)


def _word_metrics(words: Column) -> Column:
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        count_repeated_words(words).alias("n_repeat_words"),
    )


def _line_metrics(lines: Column) -> Column:
    def count_failures(rule: str) -> Column:
        return (
            F.size(F.filter(lines, lambda line: line["rule"] == rule))
            .cast("long")
            .alias(rule)
        )

    valid_lines = F.filter(lines, lambda line: line["rule"].isNull())["text"]
    failed_lines = F.filter(lines, lambda line: line["rule"].isNotNull())["text"]
    duplicate_count = let(
        F.filter(lines["text"], lambda line: line.rlike(WORD_PATTERN)),
        lambda non_blank: F.size(non_blank) - F.size(F.array_distinct(non_blank)),
    )
    return F.struct(
        duplicate_count.cast("long").alias("n_dup_lines"),
        F.struct(*map(count_failures, LINE_RULES)).alias("removed_lines"),
        F.length(F.array_join(failed_lines, "")).cast("long").alias("lost_chars"),
        F.length(F.array_join(valid_lines, "")).cast("long").alias("kept_chars"),
        F.array_join(valid_lines, "\n").alias("clean_text"),
    )


def _evaluate_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    text = null_to_empty("text")
    lines = F.transform(
        F.split(text, "\n"),
        lambda line: F.struct(
            line.alias("text"), first_failed_rule(line, rules).alias("rule")
        ),
    )
    metrics = F.struct(
        let(extract_words(text), _word_metrics).alias("words"),
        let(lines, _line_metrics).alias("lines"),
    )
    num_words = F.col("n_words")
    removed_chars = F.col("lost_chars")
    is_too_short = num_words < rules.min_words
    is_repetitive = F.col("n_repeat_words") * 100 > num_words * rules.max_repeat_percent
    exceeds_removal_limit = (
        removed_chars * 100
        > (removed_chars + F.col("kept_chars")) * rules.max_lost_percent
    )
    reason = (
        F.when(is_too_short, "too_short")
        .when(is_repetitive, "repetitive")
        .when(exceeds_removal_limit, "lost_too_much")
    )
    return (
        docs.select(F.struct("*").alias("row"), F.col("text"))
        .select("row", evaluate_once(metrics).alias("figures"))
        .select("row", "figures.words.*", "figures.lines.*")
        .withColumn(
            "n_symbols", _count_matches(null_to_empty("row.text"), SYMBOL_PATTERN)
        )
        .withColumns(
            {
                "base_failed": is_too_short | is_repetitive,
                "kept": reason.isNull(),
                "reason": reason,
            }
        )
    )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics for `text`, the `clean_text` and a `kept` flag to every row.

    `removed_lines` counts the dropped lines by rule. `base_failed` flags texts that are too short
    or repetitive before cleaning, and `reason` names the first document rule that failed. Null
    text is treated as empty, and therefore too short. Texts are evaluated in full, regardless of
    length. Rows are evaluated independently, so duplicates are preserved. The added columns
    overwrite input columns of the same name. Empty input returns no rows.
    """
    evaluated = _evaluate_rules(docs, rules)
    return unpack_row(
        evaluated, **{name: F.col(name) for name in evaluated.columns if name != "row"}
    )


def keep_good_documents(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass `evaluate_quality`, with `text` cleaned and no other changes."""
    return unpack_row(
        _evaluate_rules(docs, rules).filter("kept"), text=F.col("clean_text")
    )
