"""Convert raw documents to token IDs: language filtering, near-dedup, decontamination, redaction and encoding.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. Its output
is materialized in the shared checkpoint directory, so losing an executor recomputes at most one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when, xxhash64

from clickweir.llm import bpe
from clickweir.llm.arrays import temp_column_name
from clickweir.llm.decontamination import BenchmarkIndex, drop_contaminated
from clickweir.llm.language_id import LanguageModel, filter_by_language
from clickweir.llm.queries import read_table, load_word_tokenizer
from clickweir.llm.secret_scan import redact_secrets
from clickweir.llm.simhash import GridJoin, drop_near_duplicates
from clickweir.sources.scratch import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or does not confidently match a labelled language.

    If no document is labelled, there are no accepted languages and the result is empty.
    """
    return filter_by_language(docs, LanguageModel.fit(docs))


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate with SimHash, keeping one copy of the lowest-ID document in each near-duplicate cluster."""
    return drop_near_duplicates(docs, shingle_words=3, join=GridJoin(max_distance=3))


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(
        docs, BenchmarkIndex.build(read_table(spark, sf_dir, "benchmark"))
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and update ``n_chars``. Rows without secrets are unchanged."""
    original_hash_col = temp_column_name()
    redacted = redact_secrets(docs.withColumn(original_hash_col, xxhash64("text")))
    n_chars = when(
        col(original_hash_col) == xxhash64("text"), col("n_chars")
    ).otherwise(length("text"))
    return redacted.withColumn("n_chars", n_chars).drop(original_hash_col)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null text produces no tokens."""
    encoded = bpe.encode(docs, load_word_tokenizer())
    return encoded.withColumn("n_tokens", size("token_ids").cast("bigint")).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
