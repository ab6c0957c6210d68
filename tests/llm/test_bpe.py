import json
import os
from hashlib import sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from clickweir.llm import bpe
from clickweir.llm.queries import read_table, token_round_trip
from clickweir.sources.storage import create_literal_df
from tests.comparing import assert_rows, collect_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents

WORD_ENDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
EDGE_CASE_CHARACTERS = (
    "\N{NO-BREAK SPACE}\N{IDEOGRAPHIC SPACE}\N{COMBINING ACUTE ACCENT}Σİ語😀"
)
TEXT_FRAGMENTS = [
    *" \n\t'aesth1!",
    *EDGE_CASE_CHARACTERS,
    "  ",
    "'ll",
    "the",
    "</w>",
    "<|endoftext|>",
    "<|startoftext|>",
    "<|",
]


def both(filename):
    path = Path(os.environ["TOKENIZER_DIR"], filename)
    return bpe.BpeTokenizer.from_file(path), Tokenizer.from_file(str(path))


@pytest.fixture(scope="module", params=[WORD_ENDS, BYTES])
def tokenizers(request):
    return both(request.param)


def reference_round_trip(reference_tokenizer, text):
    ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, reference_tokenizer.decode(ids, skip_special_tokens=False)


@settings(max_examples=150, deadline=None, database=None)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=20,
    )
)
def test_encode_and_decode_match_reference_tokenizer(tokenizers, texts):
    tokenizer, reference_tokenizer = tokenizers
    ids = tokenizer.encode(pa.array(texts))
    assert list(zip(ids.to_pylist(), tokenizer.decode(ids).to_pylist())) == [
        reference_round_trip(reference_tokenizer, t) for t in texts
    ]


def test_handles_edge_case_rows_and_very_long_words(spark, tokenizers):
    tokenizer, reference_tokenizer = tokenizers
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a" * 50_001),
        (9, "thereanother" * 3000),
        (9, "!" * 65),
        (9, "!" * 65),
    ]
    encoded_df = bpe.encode(
        documents(spark, rows).withColumn("token_ids", lit("extra")), tokenizer
    )
    assert_rows(
        bpe.decode(encoded_df, tokenizer),
        [(*row, *reference_round_trip(reference_tokenizer, row[1])) for row in rows],
    )
    assert bpe.encode(documents(spark, []), tokenizer).collect() == []


def test_token_round_trip_matches_reference_tokenizer(spark, tables):
    _, reference_tokenizer = both(WORD_ENDS)
    expected = []
    for doc_id, text in collect_rows(
        read_table(spark, tables, "documents").select("doc_id", "text")
    ):
        ids, decoded = reference_round_trip(reference_tokenizer, text)
        digests = (
            sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), decoded)
        )
        expected.append((doc_id, len(ids), *digests))
    assert_rows(token_round_trip(spark, tables), expected)


def test_byte_level_round_trip_is_lossless(spark, tables):
    encoded_df = bpe.encode(
        read_table(spark, tables, "documents"), both(BYTES)[0], round_trip=True
    )
    assert encoded_df.filter("decoded != coalesce(text, '')").count() == 0


def test_decode_skips_null_and_unknown_ids(spark):
    token_ids_df = create_literal_df(
        spark, [(None,), ([],), ([64, None, -1, 10**6, 65],)], "token_ids array<int>"
    )
    assert_rows(
        bpe.decode(token_ids_df, both(BYTES)[0]).select("decoded"),
        [("",), ("",), ("ab",)],
    )


def test_from_file_rejects_unsupported_config(tmp_path):
    config = json.loads(
        Path(os.environ["TOKENIZER_DIR"], BYTES).read_text(encoding="utf-8")
    )
    config["pre_tokenizer"]["use_regex"] = False
    (tmp_path / "whole_texts.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="across white space"):
        bpe.BpeTokenizer.from_file(tmp_path / "whole_texts.json")
