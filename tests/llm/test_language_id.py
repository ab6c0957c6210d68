import zlib

from pyspark.sql.functions import col, lit, when

from clickweir.llm.language_id import LanguageModel, filter_by_language, with_language
from clickweir.llm.queries import document_languages, in_fold, read_table
from clickweir.sources.storage import create_literal_df
from tests.comparing import assert_rows, collect_rows
from tests.llm.samples import documents

SENTENCES = [
    ("the weather is fine and the children are playing in the garden", "en"),
    ("das Wetter ist schön und die Kinder spielen im Garten", "de"),
    ("het weer is mooi en de kinderen spelen in de tuin", "nl"),
    ("il fait beau et les enfants jouent dans le jardin", "fr"),
    ("天气很好，孩子们在花园里玩", "zh"),
]


def fit_model(spark, rows):
    return LanguageModel.fit(
        create_literal_df(spark, rows, "text string, lang string").withColumn(
            "label", lit(0)
        )
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, tables, tmp_path
):
    docs_df = read_table(spark, tables, "documents")
    labels = dict(collect_rows(docs_df.select("doc_id", "lang")))
    predictions = collect_rows(document_languages(spark, tables))
    assert all(
        is_held_out == (zlib.crc32(str(i).encode()) % 5 == 0) and 0 <= score <= 1
        for i, is_held_out, _, score in predictions
    )
    held_out_correct = [
        predicted == labels[i]
        for i, is_held_out, predicted, _ in predictions
        if is_held_out and predicted != "und"
    ]
    assert (
        len(predictions) == len(labels)
        and sum(held_out_correct) >= 0.99 * len(held_out_correct) > 150
    )

    relabelled_df = docs_df.withColumn(
        "lang", when(in_fold(0, 5), "xx").otherwise(col("lang"))
    )
    relabelled_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert_rows(document_languages(spark, str(tmp_path)), predictions)


def test_groups_languages_by_family_and_handles_edge_case_rows(spark):
    model = fit_model(
        spark,
        [
            *SENTENCES,
            *SENTENCES,
            (None, "it"),
            ("123", "it"),
            ("senza etichetta", None),
        ],
    )
    assert (
        model.families == (("de", "en", "nl"), ("fr",), ("zh",))
        and len(model.weights) == 3 + 3
    )
    cases = [
        *SENTENCES,
        ("THE CHILDREN " * 50_000, "en"),
        ("die Kinder", "de"),
        ("die Kinder", "de"),
        ("花园", "zh"),
    ]
    cases += [(text, "und") for text in (None, "", " ", "12 ?! 😀 €")]
    docs_df = documents(spark, [(None, text) for text, _ in cases]).withColumn(
        "score", lit("extra")
    )
    predictions_df = with_language(docs_df, model)
    assert_rows(
        predictions_df.selectExpr("text", "lang_pred", "score > 0"),
        [(t, lang, lang != "und") for t, lang in cases],
    )
    assert_rows(
        filter_by_language(docs_df, model),
        [(None, text, "extra") for text, lang in cases if lang != "und"],
    )
    assert_rows(
        filter_by_language(docs_df, model, ["de"]),
        [(None, text, "extra") for text, lang in cases if lang == "de"],
    )
    assert_rows(
        with_language(documents(spark, [(1, None)]), model), [(1, None, "und", 0.0)]
    )
    assert with_language(documents(spark, []), model).collect() == []


def test_handles_single_language_and_empty_training_sets(spark):
    docs_df = documents(spark, [(1, "anything")])
    assert_rows(
        with_language(docs_df, fit_model(spark, SENTENCES[:1])),
        [(1, "anything", "en", 1.0)],
    )
    assert_rows(
        with_language(docs_df, fit_model(spark, [])), [(1, "anything", "und", 0.0)]
    )
