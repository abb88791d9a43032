"""Small synthetic corpora for testing the corpus operators."""

import random

import pyarrow.parquet as pq

from tests.support import make_df

DOCS_SCHEMA = "doc_id bigint, text string"

# Fragments that exercise tokenizer and splitter edge cases.
FRAGMENTS = [
    *["a", "B", "the", "'s", "'re", "'", ".", "1", "23", "ab" * 50, "<|endoftext|>"],
    *[
        " ",
        " ",
        "  ",
        "\n",
        "\n\n",
        "\t",
        "\r\n",
        "\x0b",
        "\x1c",
        "\x00",
        "\x85",
        "\xa0",
        " ",
    ],
    *["é", "É", "İ", "ß", "Σ", "é", "語", "😀", "﻿"],
]


def make_edge_case_texts(
    count: int, max_fragments: int = 12, seed: int = 0
) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(max_fragments)))
        for _ in range(count)
    ]


def make_random_text(seed: int | str, num_words: int) -> str:
    """Generate a text of random words. Texts from different seeds share almost no words."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("ghijklmnopqrstuvwyz", k=rng.randint(4, 8)))
        for _ in range(num_words)
    )


def make_docs_df(spark, texts):
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return make_docs_df_from_rows(spark, enumerate(texts))


def make_docs_df_from_rows(spark, rows):
    return make_df(spark, DOCS_SCHEMA, rows).repartition(3)


def with_conflicting_columns(docs, *names: str):
    """Add columns whose names collide with an operator's intermediate or output columns."""
    return docs.selectExpr("*", *[f"'extra' AS `{name}`" for name in names])


def read_document_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].fill_null("").to_pylist())
    )
