import shutil

import pyarrow as pa
from pyspark.sql.functions import lit

import corpus_pipeline
from clickweir.llm.queries import read_table, load_word_tokenizer
from clickweir.sources.scratch import materialize
from clickweir.sources.storage import create_literal_df
from tests.comparing import assert_rows, collect_rows
from tests.llm.samples import generate_text

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def test_each_stage_affects_only_targeted_rows(spark, tables):
    passage = read_table(spark, tables, "benchmark").first().text
    texts = {
        1: generate_text(1, 4000),
        2: f"{generate_text(1, 4000)} again",
        3: None,
        4: "12 34",
        5: f"{generate_text(2, 100)} {passage}",
        # Fake credential for testing.
        6: f"{generate_text(3, 100)} password=madeup123",
        None: generate_text(4, 100),
    }
    rows = [(doc_id, text, "en", None, -1) for doc_id, text in texts.items()]
    docs_df = create_literal_df(spark, rows * 2, DOCUMENT_SCHEMA).withColumns(
        {"score": lit(1), "fingerprint": lit(2)}
    )
    stage_dfs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], tables)))

    doc_ids_by_stage = [
        sorted((row.doc_id for row in df.collect()), key=str) for df in stage_dfs[1:]
    ]
    assert doc_ids_by_stage == [
        [1, 1, 2, 2, 5, 5, 6, 6, None, None],
        [1, 5, 6, None],
        *[[1, 6, None]] * 3,
    ]
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    redacted_text = f"{generate_text(3, 100)} [REDACTED]"
    assert_rows(
        stage_dfs[-2].select("text", "n_chars"),
        [(texts[1], -1), (texts[None], -1), (redacted_text, len(redacted_text))],
    )
    (ids,) = load_word_tokenizer().encode(pa.array([redacted_text])).to_pylist()
    assert collect_rows(
        stage_dfs[-1].filter("doc_id = 6").select("token_ids", "n_tokens")
    ) == [(ids, len(ids))]


def test_empty_corpus_returns_empty_result(spark, tables, tmp_path):
    create_literal_df(spark, [], DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    shutil.copy(f"{tables}/benchmark.parquet", tmp_path)
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_all_stages_handle_invalid_utf8(spark, tables):
    # Synthetic text with intentionally invalid UTF-8 bytes.
    docs_df = spark.sql(
        "SELECT 1L doc_id, 'the ' || string(X'FFC3') || ' end' text, 'en' lang, '' source, 9L n_chars"
    )
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, tables))
    assert docs_df.first().n_tokens > 2
