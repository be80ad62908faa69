"""Extract the main text of web pages using tag-path ratios (based on Wu et al., 2013).

The blocks of an article share a few tag paths, which contain long, punctuated text. Text length and
punctuation are aggregated per path, smoothed over the path tree, and combined into one score; paths that
score close to the page's maximum are classified as content. Pages are scored independently, so there is no shuffle.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from tillwise.llm.columns import annotate
from tillwise.llm.html_blocks import HEADINGS, PARAGRAPHS, Block, TagPath, read_blocks

_GENERIC_CONTAINERS = ("div", "section")
_PUNCTUATION = re.compile("[.,;:!?…。，、；：！？،؟।]")


@dataclass(frozen=True)
class ExtractionSettings:
    """Settings for main text extraction.

    ``threshold`` is the minimum content score, as a fraction of the highest path score. ``decay`` is the factor
    applied to a ratio for each container crossed during smoothing. ``outside`` is the weight of paths outside the
    subtree that contains the article or its headline and at least ``min_central_share`` of the prose. Paths with
    a link density above ``max_link_share`` are treated as menus.
    """

    threshold: float = 0.3
    decay: float = 0.1
    outside: float = 0.25
    min_central_share: float = 0.15
    max_link_share: float = 0.7


def _subtree_paths(roots: set[TagPath], paths: list[TagPath]) -> set[TagPath]:
    descendants: set[TagPath] = set()
    for path in paths:
        if path.parent in roots or path.parent in descendants:
            descendants.add(path)
    return descendants


def _smooth(
    ratios: dict[TagPath, float], paths: list[TagPath], decay: float
) -> dict[TagPath, float]:
    """Assign each path the maximum ratio over all paths, decayed for each container between them.

    A paragraph's ratio propagates without decay to its container and that container's headings, lists and tables,
    but decays into nested ``div`` and ``section`` elements. No decay applies within an ``article`` element.
    """
    article_paths = _subtree_paths(
        {path for path in paths if path.tag == "article"}, paths
    )
    smoothed = {path: ratios.get(path, 0.0) for path in paths}
    for path in reversed(paths[1:]):
        weight = 1.0 if path.tag in PARAGRAPHS or path in article_paths else decay
        smoothed[path.parent] = max(smoothed[path.parent], weight * smoothed[path])
    for path in paths[1:]:
        weight = (
            1.0
            if path.tag not in _GENERIC_CONTAINERS or path in article_paths
            else decay
        )
        smoothed[path] = max(smoothed[path], weight * smoothed[path.parent])
    return smoothed


def _main_content_paths(
    prose_chars: dict[TagPath, int], paths: list[TagPath], min_share: float
) -> set[TagPath]:
    """Return the paths in the innermost article or headline container with at least ``min_share`` of the prose."""
    totals, candidates = Counter(prose_chars), {
        path for path in paths if path.tag in ("article", "main")
    }
    candidates |= {path.parent for path in prose_chars if path.tag == "h1"}
    for path in reversed(paths[1:]):
        totals[path.parent] += totals[path] * (path.tag not in HEADINGS)
        if path in candidates:
            candidates.add(path.parent)
    eligible = {
        path for path in candidates if totals[path] >= min_share * totals[paths[0]]
    }
    innermost = eligible - {path.parent for path in eligible}
    return innermost | _subtree_paths(innermost, paths)


def _path_scores(
    blocks: list[Block], paths: list[TagPath], settings: ExtractionSettings
) -> dict[TagPath, float]:
    """Combine the text and punctuation ratios into a score for each path that has text and is not a menu."""
    n_blocks = Counter()
    chars = Counter()
    link_chars = Counter()
    punctuation_counts = Counter()
    for block in blocks:
        n_blocks[block.path] += 1
        chars[block.path] += len(block.text)
        link_chars[block.path] += block.link_chars
        punctuation_counts[block.path] += len(_PUNCTUATION.findall(block.text))
    prose_chars = {
        p: chars[p] - link_chars[p]
        for p in n_blocks
        if link_chars[p] <= settings.max_link_share * chars[p]
    }

    main_paths = _main_content_paths(prose_chars, paths, settings.min_central_share)
    # Paragraphs in one container accumulate sublinearly; those in repeated containers, such as teasers, are averaged.
    scale = {
        p: (1.0 if p in main_paths else settings.outside)
        / math.sqrt(n_blocks[p] * (p.parent or p).n_elements)
        for p in prose_chars
    }
    text_ratios = _smooth(
        {p: prose_chars[p] * scale[p] for p in prose_chars}, paths, settings.decay
    )
    punctuation_ratios = _smooth(
        {p: (punctuation_counts[p] + 1) * scale[p] for p in prose_chars},
        paths,
        settings.decay,
    )
    return {p: math.sqrt(text_ratios[p] * punctuation_ratios[p]) for p in prose_chars}


def main_text(html: str, settings: ExtractionSettings = ExtractionSettings()) -> str:
    """Return the content blocks, one per line, with their headings and any lists, tables and code between them."""
    blocks, paths = read_blocks(html)
    scores = _path_scores(blocks, paths, settings)
    min_score = settings.threshold * max(scores.values(), default=0)
    content_indices = {
        i for i, block in enumerate(blocks) if scores.get(block.path, -1) >= min_score
    }
    for i in range(min(content_indices, default=0), max(content_indices, default=0)):
        if blocks[i].path in scores and blocks[i].path.tag not in {
            "p",
            *_GENERIC_CONTAINERS,
            *HEADINGS,
        }:
            content_indices.add(i)
    for i in reversed(range(len(blocks) - 1)):
        if (
            blocks[i].path.tag in HEADINGS
            and i + 1 in content_indices
            and blocks[i + 1].path.tag != "h1"
        ):
            content_indices.add(i)
    return "\n".join(blocks[i].text for i in sorted(content_indices))


def extract_main_text(
    pages: DataFrame, settings: ExtractionSettings = ExtractionSettings()
) -> DataFrame:
    """Add ``text``, the main content extracted from the full ``html``, and ``n_chars``, its length in code points.

    Character references are decoded and whitespace within a block is collapsed to one space. Null, empty and
    boilerplate-only pages produce an empty string. Tied paths are all kept. All rows are preserved, including
    duplicates, and existing columns with these names are overwritten.
    """
    extracted = annotate(
        pages,
        lambda batch: [[main_text(html, settings) for html in batch.to_pylist()]],
        "text string",
        source="html",
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))
