"""Hierarchical language identification: predict the language family, then the language within it.

Both stages use one-vs-one voting between linear SVMs over hashed byte n-grams. The classifier for two related
languages is trained on only those two, so it learns their distinguishing features rather than shared ones.
Classifiers are trained in parallel in Spark tasks using dual coordinate descent (Hsieh et al., 2008).
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    col,
    inline,
    isnotnull,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from clickweir.llm.arrays import (
    to_bytes_and_offsets,
    lengths_to_offsets,
    sorted_distinct,
    to_struct_array,
    text_or_empty,
    temp_column_name,
    with_computed_columns,
)
from clickweir.sources.cluster import get_task_count
from clickweir.sources.storage import create_literal_df

UNDETERMINED = "und"
# ISO 639-1 codes of easily confused languages, grouped by family.
FAMILIES = {
    "germanic": (
        "af",
        "da",
        "de",
        "en",
        "fo",
        "fy",
        "is",
        "lb",
        "nb",
        "nl",
        "nn",
        "no",
        "sv",
    ),
    "romance": ("ca", "es", "fr", "gl", "it", "la", "oc", "pt", "ro"),
    "slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "celtic": ("br", "cy", "ga", "gd"),
    "finnic": ("et", "fi"),
    "turkic": ("az", "kk", "ky", "tk", "tr", "tt", "uz"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "malayic": ("id", "ms"),
}

_FEATURE_BITS = 18
_GRAM_BYTES = (2, 4)
_LETTER = r"\p{L}"
_EPOCHS = 30
_TOLERANCE = 0.05
_OVERSAMPLING_FACTOR = 1.5
# Per language: the sampling fraction, plus its class sign and sample quota for each classifier that uses it.
_SAMPLE_PLAN_SCHEMA = (
    "label string, share double, seats array<struct<machine int, sign int, quota int>>"
)
_SLICE_BYTES = 2**18
_PREDICTION_SCHEMA = "lang_pred string, score double"


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier: labels grouped by family, and SVM weights keyed by class pair."""

    families: tuple[tuple[str, ...], ...]
    weights: Mapping[tuple[tuple[str, ...], tuple[str, ...]], np.ndarray]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        samples_per_class: int = 2000,
        cost: float = 4.0,
        families: Mapping[str, Sequence[str]] = FAMILIES,
        text_column: str = "text",
        label_column: str = "lang",
    ) -> "LanguageModel":
        """Train on labelled rows that contain a letter. A label not in ``families`` forms its own family.

        Each class of a binary classifier gets at most ``samples_per_class`` distinct, untruncated texts, split
        evenly across its languages. Sampling is hash-based, so duplicates and row order do not affect the model.
        ``cost`` is the SVM penalty (C) for margin violations.
        """
        spark = docs.sparkSession
        labelled = docs.select(
            col(label_column).cast("string"), text_or_empty(text_column)
        ).toDF("label", "text")
        labelled = labelled.filter(isnotnull("label") & col("text").rlike(_LETTER))
        counts = dict(
            labelled.groupBy("label").agg(approx_count_distinct("text")).collect()
        )
        groups = _group_by_family(sorted(counts), families)
        class_pairs = list(combinations(groups, 2))
        class_pairs += [
            ((left,), (right,))
            for group in groups
            for left, right in combinations(group, 2)
        ]
        if not class_pairs:
            return cls(groups, {})

        quotas = defaultdict(list)
        for svm_id, class_pair in enumerate(class_pairs):
            for sign, class_labels in zip((1, -1), class_pair):
                for label in class_labels:
                    quotas[label].append(
                        (svm_id, sign, ceil(samples_per_class / len(class_labels)))
                    )
        plan = [
            (label, _OVERSAMPLING_FACTOR * (samples_per_class + 20) / n, quotas[label])
            for label, n in counts.items()
        ]
        plan = create_literal_df(spark, plan, _SAMPLE_PLAN_SCHEMA)
        hashed = labelled.withColumn(
            "lot", shiftrightunsigned(xxhash64("text"), 11) / 2**53
        )
        sampled = (
            hashed.join(broadcast(plan.drop("seats")), "label")
            .filter("lot < share")
            .distinct()
        )
        sampled = sampled.withColumn(
            "place", row_number().over(Window.partitionBy("label").orderBy("lot"))
        )
        examples = with_computed_columns(
            sampled.filter(col("place") <= samples_per_class),
            col("text"),
            lambda texts: to_struct_array(features=_extract_features(texts)),
            "features array<int>",
        )
        assigned = examples.join(broadcast(plan), "label").select(
            "lot", "place", "features", inline("seats")
        )

        def fit_classifier(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by([("lot", "ascending"), ("sign", "ascending")])
            weights = _fit_svm(
                rows["features"].to_numpy(), rows["sign"].to_pylist(), cost
            )
            return pa.table(
                {"machine": rows["machine"][:1], "weights": [weights.tobytes()]}
            )

        by_svm = (
            assigned.filter("place <= quota")
            .repartition(get_task_count(spark), "machine")
            .groupBy("machine")
        )
        fitted = by_svm.applyInArrow(
            fit_classifier, "machine int, weights binary"
        ).collect()
        return cls(
            groups,
            {
                class_pairs[row.machine]: np.frombuffer(row.weights, np.float32)
                for row in fitted
            },
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return ``lang_pred`` and ``score`` for each text. Texts must be non-null."""
        labels = np.full(len(texts), UNDETERMINED, object)
        margins = np.zeros(len(texts))
        valid_indices = pc.indices_nonzero(
            pc.match_substring_regex(texts, _LETTER)
        ).to_numpy()
        if self.families:
            features = _extract_features(texts.take(valid_indices))
            predicted_family, family_margin = self._vote(self.families, features)
            for family_index, family in enumerate(self.families):
                family_rows = np.flatnonzero(predicted_family == family_index)
                predicted_language, margin = self._vote(
                    list(zip(family)), features.take(family_rows)
                )
                labels[valid_indices[family_rows]] = np.array(family, object)[
                    predicted_language
                ]
                margins[valid_indices[family_rows]] = np.minimum(
                    margin, family_margin[family_rows]
                )
        return to_struct_array(
            lang_pred=pa.array(labels, pa.string()),
            score=np.tanh(2 * np.maximum(margins, 0)),
        )

    def _vote(
        self, classes: Sequence[tuple[str, ...]], features: pa.LargeListArray
    ) -> tuple[np.ndarray, ...]:
        """Return each text's top-voted class index and its minimum margin. The larger minimum margin breaks ties."""
        lengths = features.value_lengths().to_numpy()
        feature_indices = features.flatten().to_numpy()
        votes = np.zeros((len(classes), len(features)))
        min_margins = np.full((len(classes), len(features)), np.inf)
        for i, j in combinations(range(len(classes)), 2):
            weights = self.weights[classes[i], classes[j]]
            margin = np.add.reduceat(
                weights[feature_indices], lengths_to_offsets(lengths)[:-1]
            ) / np.sqrt(lengths)
            for class_index, class_margin in ((i, margin), (j, -margin)):
                votes[class_index] += class_margin > 0
                min_margins[class_index] = np.minimum(
                    min_margins[class_index], class_margin
                )
        candidate_margins = np.where(votes == votes.max(axis=0), min_margins, -np.inf)
        return candidate_margins.argmax(axis=0), candidate_margins.max(axis=0)


def _group_by_family(
    labels: Sequence[str], families: Mapping[str, Sequence[str]]
) -> tuple[tuple[str, ...], ...]:
    family_by_label = {
        label: family for family, members in families.items() for label in members
    }
    groups = defaultdict(list)
    for label in labels:
        groups[family_by_label.get(label, (label,))].append(label)
    return tuple(map(tuple, groups.values()))


def _extract_features(texts: pa.Array) -> pa.LargeListArray:
    """Return the distinct hashed byte n-grams of each lowercased text, treating ASCII non-letters as spaces."""
    texts = pc.binary_join_element_wise(
        "  ", pc.utf8_lower(texts.cast(pa.string())), "  ", ""
    )
    data, offsets = to_bytes_and_offsets(texts)
    data = np.where(
        (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z"))), data, np.uint8(0x20)
    )
    data = np.concatenate([data, np.full(3, 0x20, np.uint8)])
    # Each text is padded with two spaces on both sides, so no n-gram contains letters from two texts.
    four_grams = np.ndarray(len(data) - 3, "<u4", data, strides=(1,))
    row_prefixes = (
        np.repeat(np.arange(len(texts), dtype=np.int64), np.diff(offsets))
        << _FEATURE_BITS
    )
    keys = []
    for size in _GRAM_BYTES:
        hashed = (
            (four_grams & np.uint32(256**size - 1)) * np.uint32(0x9E3779B1)
        ) >> (32 - _FEATURE_BITS)
        keys.append(
            np.delete(
                row_prefixes | hashed, (offsets[1:, None] - np.arange(1, size)).ravel()
            )
        )
    keys = sorted_distinct(np.concatenate(keys))
    feature_offsets = np.searchsorted(keys, np.arange(len(texts) + 1) << _FEATURE_BITS)
    return pa.LargeListArray.from_arrays(
        feature_offsets, (keys & (2**_FEATURE_BITS - 1)).astype(np.int32)
    )


def _fit_svm(
    examples: Sequence[np.ndarray], signs: Sequence[int], cost: float
) -> np.ndarray:
    """Fit weights that minimise the L2-regularised hinge loss, with each feature vector scaled to unit norm."""
    weights = np.zeros(2**_FEATURE_BITS)
    duals = [0.0] * len(examples)
    rng = np.random.default_rng(0)
    for _ in range(_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(len(examples)).tolist():
            feature_indices = examples[i]
            value = signs[i] / len(examples[i]) ** 0.5
            step = min(
                max(1 - value * weights[feature_indices].sum(), -duals[i]),
                cost - duals[i],
            )
            if step:
                duals[i] += step
                weights[feature_indices] += step * value
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return weights.astype(np.float32)


def with_language(
    docs: DataFrame, model: LanguageModel, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and ``score`` columns, using only the full text as input.

    The score ranges from 0 to 1 and increases with the smallest margin across both stages. It is 1 for a
    single-language model. Null texts and texts without letters get ``und`` with score 0, as do all texts if
    the model has no languages. Exact ties resolve to the first label in alphabetical order.
    """
    return with_computed_columns(
        docs,
        text_or_empty(text_column),
        model.predict,
        _PREDICTION_SCHEMA,
        _SLICE_BYTES,
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Sequence[str] | None = None,
    min_score: float = 0.1,
    text_column: str = "text",
) -> DataFrame:
    """Return the unmodified rows predicted as one of ``languages`` (default: any) with at least ``min_score``."""
    prediction_column = temp_column_name()

    def predict_batch(texts: pa.Array) -> pa.StructArray:
        return to_struct_array(**{prediction_column: model.predict(texts)})

    schema = f"{prediction_column} struct<{_PREDICTION_SCHEMA}>"
    scored = with_computed_columns(
        docs, text_or_empty(text_column), predict_batch, schema, _SLICE_BYTES
    )
    predicted = col(prediction_column)["lang_pred"]
    is_target_language = (
        predicted != UNDETERMINED
        if languages is None
        else predicted.isin(list(languages))
    )
    return scored.filter(
        is_target_language & (col(prediction_column)["score"] >= min_score)
    ).drop(prediction_column)
