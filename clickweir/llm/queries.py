"""Predefined corpus jobs. Each takes a SparkSession and a folder of Parquet tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from clickweir.llm import bpe
from clickweir.llm.arrays import text_or_empty
from clickweir.llm.chat import format_chats
from clickweir.llm.decontamination import BenchmarkIndex, detect_contamination
from clickweir.llm.html_extraction import BlockClassifier, with_main_text
from clickweir.llm.kneser_ney import NgramModel, with_perplexity
from clickweir.llm.language_id import LanguageModel, with_language
from clickweir.llm.secret_scan import BASE_RULES, with_secrets
from clickweir.llm.sharding import with_shards
from clickweir.llm.simhash import find_near_duplicate_groups
from clickweir.llm.top_k import quantize, top_k_inner_product
from clickweir.sources.scratch import scratch_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table: documents, embeddings, pages, benchmark or conversations."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def get_reference_sql(name: str) -> str:
    """Return the DuckDB query that defines a job's expected output. It reads views named after the tables."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def load_word_tokenizer(folder: str | None = None) -> bpe.BpeTokenizer:
    """Load the lowercasing BPE tokenizer with end-of-word markers from ``folder`` (default: ``$TOKENIZER_DIR``)."""
    return bpe.BpeTokenizer.from_file(
        Path(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    )


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash (3-word shingles) and the minimum id in its component (Hamming distance <= 3)."""
    groups = find_near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top 20 other embeddings by inner product for every 20th id, with vectors quantized to steps of 1/64."""
    vectors = read_table(spark, folder, "embeddings").withColumn(
        "embedding", quantize("embedding", 64)
    )
    return top_k_inner_product(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarise the matching benchmark items."""
    index = BenchmarkIndex.build(read_table(spark, folder, "benchmark"))
    return detect_contamination(
        read_table(spark, folder, "documents"), index
    ).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(items)) AS n_items",
        "sha2(array_join(sort_array(cast(items AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token ids and decoded text."""
    return bpe.encode(
        read_table(spark, folder, "documents"), load_word_tokenizer(), round_trip=True
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(concat_ws(' ', cast(token_ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def secret_findings(spark: SparkSession, folder: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the base rule matches."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return with_secrets(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a slot in one of eight shards whose row counts differ by at most one."""
    text = text_or_empty("text")
    manifest = read_table(spark, folder, "documents").select(
        "doc_id",
        (octet_length(text).cast("bigint") + 1).alias("size"),
        crc32(text).alias("text_crc32"),
    )
    return with_shards(manifest, shards=8).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def ngram_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document with a trigram language model trained on six of seven folds."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id", "text", in_fold(2, 7).alias("held_out")
    )
    model = NgramModel.train(
        docs.filter("NOT held_out"), scratch_folder(spark, "ngram-model")
    )
    train_tokens = lit(model.train_tokens).cast("bigint").alias("train_tokens")
    return with_perplexity(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, folder, "pages")
    extracted = with_main_text(pages, BlockClassifier.fit(pages))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def rendered_chats(spark: SparkSession, folder: str) -> DataFrame:
    """Render each conversation as ChatML and report any role repairs."""
    return format_chats(read_table(spark, folder, "conversations"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on four of five folds."""
    docs = read_table(spark, folder, "documents").withColumn("held_out", in_fold(0, 5))
    model = LanguageModel.fit(docs.filter("NOT held_out"))
    return with_language(docs, model).select("doc_id", "held_out", "lang_pred", "score")
