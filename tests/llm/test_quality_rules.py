import random
import re
from collections import Counter

import pytest

from tests.llm.made_up import EDGE_CASE_TEXTS, collect_sorted, corpus, generate_text
from tillwise.llm.quality_rules import (
    BASE_POLICY,
    RULES,
    STANDARD_POLICY,
    STRICT_POLICY,
    ablations,
    apply_policy,
    evaluate_rules,
    policy_changes,
)

# Synthetic texts keyed by rule name. Each fails that rule and passes all other enforced rules.
FAILING_TEXTS = {
    "too_few_words": generate_text(1, 49),
    "repeated_windows": generate_text(2, 30) + " " + generate_text(2, 30),
    "symbols": generate_text(3).replace(" ", "## "),
    "letterless_words": " ".join(
        f"{word} {1000 + i}" for i, word in enumerate(generate_text(4).split())
    ),
    "upper_case": generate_text(5).upper(),
    "odd_word_length": " ".join(word * 4 for word in generate_text(6).split()),
    "duplicate_line_text": "\n".join(
        f"{word}\nabcdefghijk" for word in generate_text(7).split()
    ),
    "bullet_lines": "\n".join(f"- {generate_text(seed, 12)}" for seed in range(10)),
    "ellipsis_lines": "\n".join(f"{generate_text(seed, 12)}..." for seed in range(10)),
}


@pytest.fixture(scope="module")
def ledger(spark, tmp_path_factory):
    texts = [
        *FAILING_TEXTS.values(),
        generate_text(1, 50),
        generate_text(8) + "\nOk.\nOk.\nOk.",
        generate_text(9, 20).upper(),
    ]
    path = str(tmp_path_factory.mktemp("ledger") / "rows")
    evaluate_rules(corpus(spark, texts)).drop("text").write.parquet(path)
    return spark.read.parquet(path)


def brute_force(text: str | None) -> tuple:
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force_without_python_udfs(spark):
    random_texts = [
        "".join(random.Random(seed).choices("ab#é😀   \n\t\r\x0b\xa0", k=seed))
        for seed in range(300)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *FAILING_TEXTS.values(),
        "a a a",
        "a a a a",
        "ab c d x a bc d",
        generate_text(1, 200_000),
    ]
    metrics_df = evaluate_rules(corpus(spark, texts)).drop("text")
    assert [tuple(row[1:6]) for row in collect_sorted(metrics_df)] == [
        brute_force(text) for text in texts
    ]
    assert "Python" not in metrics_df._jdf.queryExecution().executedPlan().toString()


def test_rules_reject_failing_texts_and_accept_text_at_threshold(ledger):
    rows = collect_sorted(apply_policy(ledger))
    assert [row.sole_failure for row in rows] == [*FAILING_TEXTS, None, None, None]
    assert [row.kept for row in rows] == [False] * len(FAILING_TEXTS) + [
        True,
        True,
        False,
    ]
    assert {row.policy for row in rows} == {STANDARD_POLICY.version}


def test_ablations_count_documents_kept_without_each_rule(ledger):
    actual = {row.rule: tuple(row[1:]) for row in ablations(ledger).collect()}
    assert actual == {
        name: (2 if name in ("too_few_words", "upper_case") else 1, 1, 3)
        for name in FAILING_TEXTS
    }
    assert {tuple(row[1:]) for row in ablations(ledger.limit(0)).collect()} == {
        (0, 0, 0)
    }


def test_compares_policies_using_stored_rule_results(ledger):
    changes = {
        (row.kept_before, row.kept_after): row
        for row in policy_changes(ledger, STANDARD_POLICY, STRICT_POLICY).collect()
    }
    assert {key: row.n_docs for key, row in changes.items()} == {
        (True, True): 1,
        (True, False): 1,
        (False, False): 10,
    }
    assert changes[True, False].failure_bits == next(
        rule.mask for rule in RULES if rule.name == "duplicate_lines"
    )
    assert apply_policy(ledger, BASE_POLICY).filter("kept").count() == 9
