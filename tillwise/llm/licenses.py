"""Licence detection by diagonal voting, using only native Spark expressions.

Each word n-gram of a text is joined to its positions in the templates. Each match votes for a diagonal,
defined as its text position minus its template position: an exact copy of a template puts all its votes on
one diagonal, and an inserted or deleted word shifts the remaining votes to an adjacent one. Bands of adjacent
diagonals with enough votes are verified by their word-level edit distance from the template.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lowercased. Only the
templates are broadcast and only the votes are shuffled, never the texts.
"""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    array_min,
    array_position,
    array_remove,
    arrays_zip,
    broadcast,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    flatten,
    greatest,
    inline,
    least,
    length,
    levenshtein,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    translate,
    try_element_at,
    when,
    xxhash64,
)

from tillwise.llm.columns import bind, text_or_empty
from tillwise.llm.license_templates import BASE_PHRASES, TEMPLATES, Template

_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
# Arguments to translate() that lowercase ASCII letters and replace separators with spaces.
_NORMALISATION = (
    string.ascii_uppercase + _SEPARATORS,
    string.ascii_lowercase + " " * len(_SEPARATORS),
)
_TEXT_KEY = ("doc_id", "text_hash")
# For word-level edit distance, each distinct template word is encoded as one character, starting at this code point.
_FIRST_CODE = 0x100
_OTHER_WORD = "?"


def _word_count(template: Template) -> int:
    return sum(
        map(bool, template.text.translate(str.maketrans(*_NORMALISATION)).split(" "))
    )


def _tokenize(text: Column) -> Column:
    return array_remove(split(translate(text, *_NORMALISATION), " "), "")


def _explode_ngrams(
    df: DataFrame, words: Column, widths: Sequence[int], *passthrough_cols: str
) -> DataFrame:
    """Return one row per word position and width, with the n-gram ``hash`` and the lookahead words in ``ahead``."""
    lookahead = arrays_zip(
        *[
            F.slice("words", i + 1, size("words")).alias(str(i))
            for i in range(max(widths))
        ]
    )
    exploded = df.withColumn("words", words).select(
        *passthrough_cols, posexplode(lookahead).alias("position", "ahead")
    )
    hashes = [
        xxhash64(lit(width), *[col("ahead")[str(i)] for i in range(width)])
        for width in widths
    ]
    return exploded.select("*", posexplode(array(*hashes)).alias("width_no", "hash"))


def _ngram_words(max_width: int) -> Column:
    """Return the first ``width`` words of ``ahead``."""
    return F.slice(
        array(*[col("ahead")[str(i)] for i in range(max_width)]), 1, col("width")
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[Template], ngram_size: int
) -> DataFrame:
    """Return one row per template. A template shorter than ``ngram_size`` is a single n-gram of its own length."""
    rows = [
        struct(
            *[
                lit(value).alias(name)
                for name, value in {"template": i, **vars(template)}.items()
            ]
        )
        for i, template in enumerate(templates)
    ]
    alphabet = lit(
        "".join(chr(_FIRST_CODE + i) for i in range(max(map(_word_count, templates))))
    )
    df = (
        spark.range(1, numPartitions=1)
        .select(inline(array(*rows)))
        .withColumn("words", _tokenize(col("text")))
    )
    codes = transform(
        "words",
        lambda word: substring(alphabet, array_position("words", word).cast("int"), 1),
    )
    return df.withColumns(
        {"codes": array_join(codes, ""), "width": least(size("words"), lit(ngram_size))}
    )


def _match_diagonals(
    texts: DataFrame, template_df: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Collect the matched ``words`` per text, template and diagonal, as (text position, code) structs."""
    ngram_index = (
        _explode_ngrams(template_df, col("words"), widths, "template", "codes", "width")
        .filter(lit(list(widths))[col("width_no")] == col("width"))
        .filter(col("position") + col("width") <= length("codes"))
        .select(
            "hash",
            "template",
            "width",
            col("position").alias("template_position"),
            _ngram_words(max(widths)).alias("spelling"),
            substring("codes", col("position") + 1, col("width")).alias("codes"),
        )
    )
    matches = _explode_ngrams(texts, _tokenize(col("text")), widths, *_TEXT_KEY).join(
        broadcast(ngram_index), "hash"
    )
    matched_words = matches.filter(
        _ngram_words(max(widths)) == col("spelling")
    ).withColumn("step", explode(sequence(lit(0), col("width") - 1)))
    word = struct(
        (col("position") + col("step")).alias("position"),
        substring("codes", col("step") + 1, 1).alias("code"),
    )
    diagonal = (
        (col("position") - col("template_position")).cast("long").alias("diagonal")
    )
    return matched_words.groupBy(*_TEXT_KEY, "template", diagonal).agg(
        collect_set(word).alias("words")
    )


def _verified_spans(
    texts: DataFrame, templates: Sequence[Template], ngram_size: int, max_shift: int
) -> DataFrame:
    if not templates or not all(map(_word_count, templates)):
        raise ValueError("A scan needs templates, and each template needs a word.")
    template_df = _build_template_table(texts.sparkSession, templates, ngram_size)
    widths = sorted({min(_word_count(template), ngram_size) for template in templates})
    template_metadata = broadcast(
        template_df.select("template", "label", "min_similarity", "codes")
    )
    diagonals = _match_diagonals(texts, template_df, widths).join(
        template_metadata, "template"
    )

    # Scale the diagonals of exact-match templates so that the range window never merges adjacent ones.
    scaled_diagonal = col("diagonal") * when(
        col("min_similarity") >= 1, max_shift + 1
    ).otherwise(1)
    window = Window.partitionBy(*_TEXT_KEY, "template").orderBy("lane")
    band_words = array_distinct(
        flatten(collect_list("words").over(window.rangeBetween(0, max_shift)))
    )
    bands = diagonals.withColumn("lane", scaled_diagonal).withColumn(
        "words", band_words
    )
    candidates = bands.filter(size("words") / length("codes") >= col("min_similarity"))

    first = array_min("words.position")
    last = array_max("words.position")
    spans = candidates.withColumns(
        {"first_word": first.cast("long"), "last_word": last.cast("long")}
    )
    positions = sequence(first, last)
    span_codes = bind(
        map_from_entries("words"),
        lambda codes: transform(positions, lambda i: try_element_at(codes, i)),
    )
    max_length = greatest(size(positions), length("codes"))
    similarity = (
        max_length - levenshtein(array_join(span_codes, "", _OTHER_WORD), col("codes"))
    ) / max_length
    verified = spans.withColumn("similarity", similarity).filter(
        col("similarity") >= col("min_similarity")
    )
    rank_key = struct("similarity", "lane")
    ranked = verified.withColumn(
        "is_best",
        rank_key == F.max(rank_key).over(window.rangeBetween(-max_shift, max_shift)),
    )
    return ranked.filter("is_best").select(
        *_TEXT_KEY, "template", "label", "first_word", "last_word", "similarity"
    )


def _keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        "doc_id",
        xxhash64(text_or_empty()).alias("text_hash"),
        text_or_empty().alias("text"),
    )


def license_spans(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    ngram_size: int = 3,
    max_shift: int = 4,
) -> DataFrame:
    """Return one row per match, with ``doc_id``, ``template`` (its index), ``label``, word span and ``similarity``.

    ``first_word`` and ``last_word`` are zero-based. ``max_shift`` is the number of words by which insertions or
    deletions may shift a match. Words not covered by a matching n-gram count as edits, so the similarity is a
    lower bound. Ties between overlapping bands resolve to the last. Spans from duplicate rows are deduplicated.
    """
    return _verified_spans(_keyed_texts(docs), templates, ngram_size, max_shift).drop(
        "text_hash"
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    ngram_size: int = 3,
    max_shift: int = 4,
) -> DataFrame:
    """Return one row per input row, aggregating the licence spans found in its full text.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` hold the count, first and last start positions,
    and labels of the ``BASE_PHRASES`` spans. ``labels`` and ``score`` hold the labels and maximum similarity
    of all spans. Labels are deduplicated, sorted and comma-separated. Texts with no spans, including null or
    empty texts, get a zero count and score, null positions and empty labels. Duplicate rows and rows with a null
    ``doc_id`` are scanned normally. Other input columns are ignored.
    """
    texts = _keyed_texts(docs)
    is_base = col("template").isin(
        [i for i, template in enumerate(templates) if template in BASE_PHRASES]
    )
    base_start = when(is_base, col("first_word"))

    def concat_labels(label: Column) -> Column:
        return array_join(sort_array(collect_set(label)), ",")

    spans = _verified_spans(texts, templates, ngram_size, max_shift)
    summaries = spans.groupBy(struct(*_TEXT_KEY).alias("text_key")).agg(
        count(base_start).alias("n_base"),
        F.min(base_start).alias("first_word"),
        F.max(base_start).alias("last_word"),
        concat_labels(when(is_base, col("label"))).alias("base_labels"),
        concat_labels(col("label")).alias("labels"),
        F.max("similarity").alias("score"),
    )
    n_words = size(_tokenize(col("text"))).cast("long").alias("n_words")
    # Null struct fields compare as equal, so the join key also matches rows with a null doc_id.
    joined = texts.select(struct(*_TEXT_KEY).alias("text_key"), "doc_id", n_words).join(
        summaries, "text_key", "left"
    )
    return joined.drop("text_key").fillna(
        {"n_base": 0, "base_labels": "", "labels": "", "score": 0.0}
    )
