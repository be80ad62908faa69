import random
import re

import pytest

from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    corpus,
    documents,
    generate_text,
)
from tillwise.llm.license_templates import NOTICES, Template
from tillwise.llm.licenses import license_spans, scan_licenses

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
FRAGMENTS = [
    "cc",
    "CC",
    "by",
    "General public",
    "license",
    "LICENSE",
    "all",
    "rights reserved",
    "é",
    "x",
]
MIT_GRANT = max((notice.text for notice in NOTICES if notice.label == "mit"), key=len)


def brute_force(text: str | None) -> tuple:
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for phrase, label in PHRASES.items()
        for start in range(len(words))
        if words[start : start + phrase.count(" ") + 1] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(labels),
    )


def test_base_phrase_scan_matches_brute_force_without_python_udfs(spark):
    def generate_random_text(rng: random.Random) -> str:
        separators = [" ", " ", "-", "\n", "_", "\x00", "\xa0", ""]
        return "".join(
            fragment + rng.choice(separators)
            for fragment in rng.choices(FRAGMENTS, k=40)
        )

    texts = [
        *EDGE_CASE_TEXTS,
        "cc by",
        "cc by " * 3000,
        generate_text(1, 100_000) + " All Rights Reserved",
    ]
    texts += [generate_random_text(random.Random(seed)) for seed in range(200)]
    result_df = scan_licenses(corpus(spark, texts))
    rows = collect_sorted(result_df)
    assert [tuple(row[1:6]) for row in rows] == [brute_force(text) for text in texts]
    for row in rows:
        assert set(filter(None, row.base_labels.split(","))) <= set(
            row.labels.split(",")
        )
        assert row.score == (1 if row.n_base else 0)
    assert "Python" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_template_matching_tolerates_small_edits(spark):
    words = [f"w{i}" for i in range(40)]
    variants = [
        words,
        [*words[:15], "extra", "words", *words[15:]],
        words[:12] + words[13:25] + words[26:],
        [*words[:20], "other", *words[21:]],
        words[:20],
        words[20:] + words[:20],
        [*words[:20], *["filler"] * 30, *words[20:]],
    ]
    docs = corpus(
        spark, [" ".join(["a", "b", "c", *variant, "z"]) for variant in variants]
    )
    spans = collect_sorted(license_spans(docs, [Template("own", " ".join(words))]))
    positions = [(row.doc_id, row.first_word, row.last_word) for row in spans]
    assert positions == [(0, 3, 42), (1, 3, 44), (2, 3, 40), (3, 3, 42)]
    assert [row.similarity for row in spans] == pytest.approx(
        [1, 40 / 42, 38 / 40, 39 / 40]
    )


def test_adds_notice_labels_and_handles_duplicate_and_null_ids(spark):
    reworded = MIT_GRANT.replace("any person", "anyone at all").replace("merge, ", "")
    rows = [
        (1, reworded),
        (2, "CC BY-NC 4.0"),
        (2, "CC BY-NC 4.0"),
        (None, "All rights reserved."),
        (3, "licensed"),
    ]
    actual = collect_sorted(scan_licenses(documents(spark, rows)))
    assert [row.n_base for row in actual] == [1, 0, 1, 1, 0]
    assert [row.labels for row in actual] == [
        "reserved",
        "mit",
        "cc-by,cc-by-nc",
        "cc-by,cc-by-nc",
        "",
    ]
    assert 0.9 < actual[1].score < 1
