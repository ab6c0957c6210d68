import re
import zlib
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import lit

from clickweir.llm import hash_tables
from clickweir.llm.hash_tables import HashTable
from clickweir.llm.kneser_ney import NgramModel, with_perplexity
from clickweir.llm.queries import ngram_scores, read_table
from tests.comparing import assert_rows, collect_rows
from tests.llm.samples import EDGE_CASE_TEXTS, documents, generate_text

START, END = " start", " end"


def tokenize(text):
    return [
        *re.findall(
            r"[^\x20\x09-\x0D]+",
            re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
        ),
        END,
    ]


class ReferenceModel:
    """Dictionary-based reference implementation of modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.words = Counter(token for text in texts for token in tokenize(text))
        self.counts = {}
        self.discounts = {}
        self.successors = defaultdict(list)
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for n in range(order, 0, -1):
            self.counts |= counts
            self.discounts[n] = self.estimated(Counter(counts.values()))
            for ngram, count in counts.items():
                self.successors[ngram[:-1]].append(count)
            counts = Counter(ngram[1:] for ngram in counts)
        self.totals = {
            context: (
                sum(counts),
                sum(
                    self.discounts[len(context) + 1][min(count, 3)] for count in counts
                ),
            )
            for context, counts in self.successors.items()
        }

    @staticmethod
    def estimated(n):
        if n[1] and n[2] and n[3] and n[4]:
            y = n[1] / (n[1] + 2 * n[2])
            discounts = [
                1 - 2 * y * n[2] / n[1],
                2 - 3 * y * n[3] / n[2],
                3 - 4 * y * n[4] / n[3],
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def grams(self, text):
        tokens = [START] * (self.order - 1) + tokenize(text)
        return list(zip(*(tokens[i:] for i in range(self.order))))

    def probability(self, ngram):
        if not ngram:
            return 1 / (len(self.words) + 1)
        if ngram[:-1] not in self.totals:
            return self.probability(ngram[1:])
        count, (total, discount_mass) = (
            self.counts.get(ngram, 0),
            self.totals[ngram[:-1]],
        )
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + discount_mass * self.probability(ngram[1:])
        ) / total

    def scores(self, text):
        counts = [self.words[token] for token in tokenize(text)]
        smoothed_total = self.words.total() + len(self.words) + 1
        log_prob = sum(log10(self.probability(ngram)) for ngram in self.grams(text))
        unigram_log_prob = sum(log10((count + 1) / smoothed_total) for count in counts)
        return (
            len(counts),
            sum(map(bool, counts)),
            unigram_log_prob,
            log_prob,
            10 ** (-log_prob / len(counts)),
        )


def test_reference_model_probabilities_sum_to_one():
    reference_model = ReferenceModel(
        [generate_text(seed, 300, 60) for seed in range(10)], 3
    )
    for context in [
        (START, START),
        ("w0", "w1"),
        ("unseen", "w2"),
        ("unseen", "unseen"),
    ]:
        assert sum(
            reference_model.probability((*context, word))
            for word in [*reference_model.words, "unseen"]
        ) == pytest.approx(1)


def test_ngram_scores_matches_reference_and_beats_unigram_baseline_on_held_out_texts(
    spark, tables
):
    rows = collect_rows(read_table(spark, tables, "documents").select("doc_id", "text"))
    is_held_out = {
        doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in rows
    }
    reference_model = ReferenceModel(
        [text for doc_id, text in rows if not is_held_out[doc_id]], 3
    )
    scores = {doc_id: reference_model.scores(text) for doc_id, text in rows}
    total_tokens = reference_model.words.total()
    assert_rows(
        ngram_scores(spark, tables),
        [(i, is_held_out[i], *s[:2], total_tokens, *s[2:]) for i, s in scores.items()],
    )
    assert (
        sum(
            log_prob - unigram_log_prob
            for i, (_, _, unigram_log_prob, log_prob, _) in scores.items()
            if is_held_out[i]
        )
        > 0
    )


@pytest.mark.parametrize("order", [1, 2, 5])
def test_reloaded_model_matches_reference_on_edge_case_rows(spark, tmp_path, order):
    training_texts = [
        *EDGE_CASE_TEXTS,
        *[generate_text(1, 400)] * 3,
        generate_text(2, 20_000),
        "  padded\x0b\x0ctext \r\n",
        "</s> <s>",
    ]
    NgramModel.train(
        documents(spark, list(enumerate(training_texts))),
        f"{tmp_path}/model",
        order,
        shard_entries=4000,
    )
    rows = [
        (None, text)
        for text in (*training_texts, generate_text(3, 200, 2000), "never seen")
    ]
    docs_df = documents(spark, rows).withColumn("n_tokens", lit("extra"))
    reference_model = ReferenceModel(training_texts, order)
    scored_df = with_perplexity(docs_df, NgramModel.load(spark, f"{tmp_path}/model"))
    assert_rows(scored_df, [(*row, *reference_model.scores(row[1])) for row in rows])


def test_model_handles_task_retries_and_unmounted_storage(spark, tmp_path, monkeypatch):
    original_write_shard = HashTable.write_shard

    def write_then_fail(table, *args):
        original_write_shard(table, *args)
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("made-up loss of an executor")

    monkeypatch.setattr(HashTable, "write_shard", write_then_fail)
    monkeypatch.setattr(hash_tables, "_MOUNTED", "nothing:")
    texts = [generate_text(seed, 200) for seed in range(5)]
    docs_df = documents(spark, list(enumerate(texts)))
    reference_model = ReferenceModel(texts, 3)
    scored_df = with_perplexity(docs_df, NgramModel.train(docs_df, f"{tmp_path}/model"))
    assert_rows(
        scored_df,
        [
            (doc_id, text, *reference_model.scores(text))
            for doc_id, text in enumerate(texts)
        ],
    )


def test_handles_empty_inputs_and_rejects_existing_model_path(spark, tmp_path):
    model = NgramModel.train(documents(spark, []), f"{tmp_path}/model")
    assert_rows(
        with_perplexity(documents(spark, [(1, "a b")]), model),
        [(1, "a b", 3, 0, 0.0, 0.0, 1.0)],
    )
    assert with_perplexity(documents(spark, []), model).collect() == []
    with pytest.raises(FileExistsError):
        NgramModel.train(documents(spark, []), f"{tmp_path}/model")


@pytest.mark.parametrize("whole_hashes", [False, True])
def test_hash_table_returns_stored_values_and_zero_for_missing_keys(
    tmp_path, whole_hashes
):
    hashes = np.sort(np.random.default_rng(1).integers(0, 2**64, 60_000, np.uint64))
    hashes[[0, -1]] = 0, 2**64 - 1
    table = HashTable.new(f"file:{tmp_path}", "test", 3, 1, whole_hashes)
    values = np.arange(60_000) % 3 * 2**40
    for shard in range(3):
        shard_mask = (table.shard_of(hashes) == shard) & (values > 0)
        table.write_shard(shard, hashes[shard_mask], [values[shard_mask]])
    assert (table.look_up(hashes)[:, 0] == values).all()
