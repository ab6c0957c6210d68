"""Small synthetic corpora for tests."""

import random

from pyspark.sql import DataFrame, SparkSession

from clickweir.sources.storage import create_literal_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two WORDS",
    "É İ ß ǅ K x",
    "😀 \x00 a\x1cb",
    "a " * 3000,
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` tuples."""
    return create_literal_df(spark, rows, "doc_id bigint, text string")


def generate_text(seed: int, num_words: int, vocab_size: int = 500) -> str:
    """Generate random text with Zipf-distributed word frequencies."""
    weights = [1 / rank for rank in range(1, vocab_size + 1)]
    return " ".join(
        f"w{word_id}"
        for word_id in random.Random(seed).choices(
            range(vocab_size), weights, k=num_words
        )
    )
