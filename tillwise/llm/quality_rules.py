"""Rule-based quality filtering using only native Spark expressions.

Metrics are computed once per text, and each failed rule sets one bit in a bitmask. The metrics and bitmask form
the ledger. Applying, comparing and ablating policies reads only the ledger, so the corpus is never rescanned.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    bit_or,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tillwise.llm.columns import bind, text_or_empty, with_fields

_WINDOW = 3


@dataclass(frozen=True)
class Rule:
    """A quality rule, where ``fails`` is a SQL predicate on the text metrics.

    The meaning of a bit must not change once a ledger has been persisted.
    """

    bit: int
    name: str
    fails: str

    @property
    def mask(self) -> int:
        return 1 << self.bit


# Most thresholds are those published for the Gopher corpus (Rae et al., 2021).
RULES = (
    Rule(0, "too_few_words", "n_words < 50"),
    Rule(1, "repeated_windows", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "symbols", "10 * n_symbols > word_chars"),
    Rule(3, "letterless_words", "5 * n_letterless_words > n_words"),
    Rule(4, "upper_case", "2 * n_capitals > word_chars"),
    Rule(5, "odd_word_length", "word_chars < 3 * n_words OR word_chars > 10 * n_words"),
    Rule(6, "duplicate_line_text", "2 * dup_line_chars > line_chars"),
    Rule(7, "bullet_lines", "n_lines > 1 AND 10 * n_bullet_lines > 9 * n_lines"),
    Rule(
        8,
        "ellipsis_lines",
        "n_ellipsis_lines > 1 AND 10 * n_ellipsis_lines > 3 * n_lines",
    ),
    Rule(9, "duplicate_lines", "10 * n_dup_lines > 3 * n_lines"),
    Rule(10, "too_many_words", "n_words > 100000"),
)


@dataclass(frozen=True)
class Policy:
    """A versioned set of enforced rules. A document is kept if it passes all of them."""

    version: str
    enforced: tuple[Rule, ...]

    @property
    def mask(self) -> int:
        return sum({rule.mask for rule in self.enforced})

    @property
    def violations(self) -> Column:
        return col("failure_bits").bitwiseAND(self.mask)

    @property
    def keeps(self) -> Column:
        return self.violations == 0


BASE_POLICY = Policy("base-1", RULES[:2])
STANDARD_POLICY = Policy("standard-1", RULES[:9])
STRICT_POLICY = Policy("strict-1", RULES)


def _items_with_duplicate_keys(
    items: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the items whose key occurs more than once. Sorting the items must make equal keys adjacent."""

    def keep_duplicates(ordered: Column) -> Column:
        def is_duplicate(item: Column, index: Column) -> Column:
            return (key(item) == key(get(ordered, index - 1))) | (
                key(item) == key(get(ordered, index + 1))
            )

        return F.filter(ordered, is_duplicate)

    return bind(sort_array(items), keep_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    N-grams are first sorted as packed integers, with the hash in the high bits and the start index in the low
    bits. Only the few with a duplicate hash are then compared as text.
    """
    n_ngrams = size(words) - (_WINDOW - 1)

    def pack_ngram(start: Column) -> Column:
        return (
            shiftleft(
                xxhash64(*[words[start + offset] for offset in range(_WINDOW)]), 32
            )
            + start
        )

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(0x7FFFFFFF).cast("int")
        return struct(
            concat_ws(" ", F.slice(words, start + 1, _WINDOW)).alias("text"),
            start.alias("start"),
        )

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, index: least(lit(_WINDOW), start - get(starts, index - 1)),
        )
        return aggregate(increments, lit(0), lambda total, count: total + count)

    candidates = _items_with_duplicate_keys(
        transform(sequence(lit(0), n_ngrams - 1), pack_ngram),
        lambda key: shiftright(key, 32),
    )
    repeated = _items_with_duplicate_keys(
        transform(candidates, unpack_ngram), lambda ngram: ngram["text"]
    )
    return when(
        n_ngrams > 1, bind(sort_array(repeated["start"]), count_covered_words)
    ).otherwise(0)


def _measurements(text: Column, words: Column, lines: Column) -> Column:
    def count_chars(strings: Column) -> Column:
        return length(concat_ws("", strings))

    def count_matches(pattern: str) -> Column:
        return regexp_count(concat(lit("\n"), text, lit("\n")), lit(pattern))

    counts = {
        "n_words": size(words),
        "word_chars": count_chars(words),
        "n_symbols": count_matches("[#*$%&|<>]"),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
        "n_letterless_words": count_matches(r"\s[^\s\p{L}]++(?=\s)"),
        "n_capitals": count_matches(r"\p{Lu}"),
        "n_lines": size(lines),
        "line_chars": count_chars(lines),
        "dup_line_chars": count_chars(lines) - count_chars(array_distinct(lines)),
        "n_bullet_lines": count_matches(r"\n[ \t]*+[-*•‣◦] "),
        "n_ellipsis_lines": count_matches(r"[.…](?<=\.\.\.|…)[ \t\r]*+\n"),
    }
    return struct(*[count.cast("long").alias(name) for name, count in counts.items()])


def evaluate_rules(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add metrics for each full text and ``failure_bits``. Dropping ``text`` from the result gives the ledger.

    Words are split on ASCII whitespace, and blank lines are ignored. Null or empty text gets 0 for every metric
    and so fails ``too_few_words``. A metric exactly at its threshold passes. All rows are preserved, including
    duplicates, and existing columns with the added names are overwritten.
    """
    text = text_or_empty()
    words = regexp_extract_all(text, lit(r"\S+"), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"\S"))
    metrics = bind(
        words,
        lambda words: bind(lines, lambda lines: _measurements(text, words, lines)),
    )
    bits = [
        when(expr(rule.fails), rule.mask).otherwise(0).cast("long") for rule in rules
    ]
    failure_bits = reduce(lambda a, b: a.bitwiseOR(b), bits, lit(0).cast("long"))
    return with_fields(docs, metrics).withColumn("failure_bits", failure_bits)


def apply_policy(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add ``kept``, the ``policy`` version, and ``sole_failure`` (the rule name if exactly one rejects the row)."""
    cases = [
        when(policy.violations == rule.mask, rule.name) for rule in policy.enforced
    ]
    sole_failure = coalesce(*cases, lit(None).cast("string"))
    return ledger.withColumns(
        {
            "kept": policy.keeps,
            "policy": lit(policy.version),
            "sole_failure": sole_failure,
        }
    )


def ablations(ledger: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """For each enforced rule, count the rows that fail it, fail only that rule, and would be kept without it.

    All counts are zero for an empty ledger.
    """
    rule_stats = [
        struct(
            lit(rule.name).alias("rule"),
            count_if(policy.violations.bitwiseAND(rule.mask) != 0).alias("n_failing"),
            count_if(policy.violations == rule.mask).alias("n_sole_failures"),
            count_if(policy.violations.bitwiseAND(~rule.mask) == 0).alias(
                "n_kept_without"
            ),
        )
        for rule in policy.enforced
    ]
    return ledger.agg(array(*rule_stats).alias("rules")).select(inline("rules"))


def policy_changes(
    ledger: DataFrame, old_policy: Policy, new_policy: Policy
) -> DataFrame:
    """Count rows and words by their outcome under two policies, with the bitwise OR of each group's failure bits."""
    by_outcome = ledger.groupBy(
        old_policy.keeps.alias("kept_before"), new_policy.keeps.alias("kept_after")
    )
    return by_outcome.agg(
        F.count("*").alias("n_docs"),
        F.sum("n_words").alias("n_words"),
        bit_or("failure_bits").alias("failure_bits"),
    )
