"""Synthetic test data: randomly generated text and edge-case rows."""

import random

import pyarrow as pa
import pyarrow.parquet as pq

SYLLABLES = {
    "aa": "ka lo mi ten ru sa the in or".split(),
    "bb": "sch ün ber ge ßa ein zu ach ol".split(),
    "cc": "é ou que ai ment ç eau le vi".split(),
}
EDGE_CASE_TEXTS = [
    *[
        None,
        "",
        " ",
        "\n\t\r\x0b\x0c",
        "x",
        "one two",
        "!!! ???",
        "1234 5678",
        "a\x00b",
        "\xa0 \x85",
    ],
    *[
        "It's  they're\n\n we'll 'tis ''s",
        "Ünï çödé é İ ß ΣΟΦΟΣ",
        "日本語のテキスト。",
        "😀👍🏽 🇫🇷",
    ],
    *[
        "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>",
        "same line\nsame line\n \n \nsame line\r\n",
    ],
]


def generate_text(seed: int, n_words: int = 120, lang: str = "aa") -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    return " ".join(word + rng.choice(["", "", "", "", "", ",", "."]) for word in words)


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"new{rng.getrandbits(32)}"
    return " ".join(words)


def corpus(spark, texts, partitions: int = 3):
    """Create a documents DataFrame with sequential ids starting at 0."""
    return documents(spark, list(enumerate(texts)), partitions)


def documents(spark, rows, partitions: int = 3):
    ids, texts = zip(*rows) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return spark.createDataFrame(table).repartition(partitions)


def collect_sorted(df, key: str = "doc_id") -> list:
    return sorted(df.collect(), key=lambda row: -1 if row[key] is None else row[key])


def write_tables(
    folder, texts, labels=(), benchmark_items=(), pages=(), ids=None, extra=()
) -> str:
    """Write the four text tables as Parquet, adding any missing ``extra`` columns filled with a sentinel value."""
    ids = range(len(texts)) if ids is None else ids
    long_type = pa.int64()
    string_type = pa.string()
    int_type = pa.int32()
    tables = {
        "documents": (
            {
                "doc_id": long_type,
                "text": string_type,
                "lang": string_type,
                "source": string_type,
                "n_chars": long_type,
            },
            [
                (i, text, text and "aa", None, text and len(text) or None)
                for i, text in zip(ids, texts)
            ],
        ),
        "labels": (
            {"doc_id": long_type, "quality": int_type, "toxic": int_type},
            labels,
        ),
        "benchmark": ({"item_id": long_type, "text": string_type}, benchmark_items),
        "pages": (
            {"page_id": long_type, "url": string_type, "html": string_type},
            pages,
        ),
    }
    for name, (columns, rows) in tables.items():
        table = pa.Table.from_pylist(
            [dict(zip(columns, row)) for row in rows], pa.schema(columns)
        )
        for column in sorted(set(extra) - set(columns)):
            table = table.append_column(
                column, pa.array(["extra"] * len(rows), string_type)
            )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
