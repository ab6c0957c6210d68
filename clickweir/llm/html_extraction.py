"""Extract the main text of web pages using minimum-cut labelling.

A classifier estimates the log-odds that each text block is content, using markup signals and shallow text
features. The log-odds become the capacities of the block's terminal edges. Smoothness edges connect adjacent
blocks and DOM siblings, and the minimum cut separates content from boilerplate, so a short line inside an
article is kept while a long one inside a menu is dropped.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import sumprod
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, shiftrightunsigned, xxhash64

from clickweir.llm.arrays import text_or_empty, with_computed_columns
from clickweir.llm.html_blocks import HEADING_TAGS, Block, Page
from clickweir.llm.html_outline import CONTAINER_LOG_ODDS, Outline
from clickweir.llm.min_cut import find_source_side

_PROSE_TAGS = frozenset(("p", "blockquote", "pre"))
_SENTENCE_ENDS = tuple(".!?:;\"'…”»。！？")

# Log-odds added to blocks that the markup identifies as boilerplate.
_BOILERPLATE_LOG_ODDS = -20.0
_NEIGHBOUR_EDGE, _SIBLING_EDGE = 4.0, 1.0
_CAPACITY_UNITS = 100
_PRIOR_STRENGTH = 0.05
_NEWTON_STEPS = 25


class Features(NamedTuple):
    """A block's feature vector, with each value discretised in [0, 1]. Also used for the per-feature weights."""

    constant: float
    length: float
    link_share: float
    ends_sentence: float
    is_prose: float
    is_heading: float
    is_headline: float
    precedes_headline: float
    in_densest_part: float


@dataclass(frozen=True)
class BlockClassifier:
    """Logistic regression on a block's features. The default weights are a prior that ``fit`` refines."""

    weights: Features = Features(
        constant=-4.0,
        length=3.0,
        link_share=-7.0,
        ends_sentence=0.7,
        is_prose=0.7,
        is_heading=0.5,
        is_headline=3.5,
        precedes_headline=-2.0,
        in_densest_part=4.0,
    )

    @classmethod
    def fit(
        cls, pages: DataFrame, sample_pages: int = 2000, html_column: str = "html"
    ) -> "BlockClassifier":
        """Train on blocks that the markup labels unambiguously, from about ``sample_pages`` distinct pages.

        The weights generalise to pages without semantic markup. Features have low cardinality, so only a
        bounded table of counts is collected to the driver. Falls back to the prior if no blocks are labelled.
        """
        fraction = sample_pages / max(1, pages.count())
        html_df = pages.select(text_or_empty(html_column).alias("html"))
        sample_df = html_df.filter(
            shiftrightunsigned(xxhash64("html"), 11) / 2**53 < fraction
        ).distinct()

        def extract_examples(batch: pa.Array) -> list[tuple]:
            return [
                (list(_extract_labelled_examples(Page(html))),)
                for html in batch.to_pylist()
            ]

        ddl = "examples array<struct<features: array<double>, is_content: boolean>>"
        train_df = with_computed_columns(
            sample_df, col("html"), extract_examples, ddl
        ).select(inline("examples"))
        counts = sorted(train_df.groupBy("features", "is_content").count().collect())
        return (
            cls(_fit_logistic_regression(cls.weights, *map(np.array, zip(*counts))))
            if counts
            else cls()
        )

    def main_text(self, html: str) -> str:
        """Return the content blocks of one page, joined by blank lines."""
        page = Page(html)
        log_odds = [
            offset + sumprod(self.weights, features)
            for offset, features in _extract_block_features(page)
        ]
        edges = [
            (u, v, round(weight * _CAPACITY_UNITS))
            for u, v, weight in _build_edges(page.blocks)
        ]
        content_indices = find_source_side(
            [round(logit * _CAPACITY_UNITS) for logit in log_odds], edges
        )
        return "\n\n".join(page.blocks[index].text for index in sorted(content_indices))


def with_main_text(
    pages: DataFrame,
    classifier: BlockClassifier = BlockClassifier(),
    html_column: str = "html",
) -> DataFrame:
    """Add a ``text`` column with each page's article, excluding menus, headers, footers, ads, forms and comments.

    Character references are decoded, whitespace and line breaks within a block collapse to one space, and
    blocks are trimmed and joined by blank lines in document order. The text is empty if the page is null,
    empty or entirely boilerplate. Unclosed and unmatched tags are tolerated.
    """

    def extract_main_text(batch: pa.Array) -> list[tuple[str]]:
        return [(classifier.main_text(html),) for html in batch.to_pylist()]

    return with_computed_columns(
        pages, text_or_empty(html_column), extract_main_text, "text string"
    )


def _fit_logistic_regression(
    prior: Features, features: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> Features:
    """Minimise mean log loss with L2 regularisation towards the prior, using a Hessian bound for stable steps."""
    freqs = counts / counts.sum()
    weights = np.array(prior)
    hessian_bound = (features.T * freqs / 4) @ features + _PRIOR_STRENGTH * np.eye(
        len(prior)
    )
    for _ in range(_NEWTON_STEPS):
        errors = 1 / (1 + np.exp(-features @ weights)) - labels
        weights -= np.linalg.solve(
            hessian_bound,
            features.T @ (freqs * errors) + _PRIOR_STRENGTH * (weights - prior),
        )
    return Features(*weights.tolist())


def _extract_labelled_examples(page: Page) -> Iterator[tuple[list[float], bool]]:
    for markup_log_odds, features in _extract_block_features(page):
        if markup_log_odds in (_BOILERPLATE_LOG_ODDS, CONTAINER_LOG_ODDS["article"]):
            yield list(map(float, features)), markup_log_odds > 0


def _build_edges(blocks: Sequence[Block]) -> Iterator[tuple[int, int, float]]:
    """Yield smoothness edges to the previous block (weight decays with tree distance) and the previous sibling."""
    last_child_index = {}
    for index, block in enumerate(blocks):
        if index:
            yield index - 1, index, _NEIGHBOUR_EDGE / (2 + block.distance)
        if block.element.parent in last_child_index:
            yield last_child_index[block.element.parent], index, _SIBLING_EDGE
        last_child_index[block.element.parent] = index


def _extract_block_features(page: Page) -> Iterator[tuple[float, Features]]:
    """Yield the markup-based log-odds offset and the feature vector of each block."""
    outline = Outline(page)
    containers, container_log_odds = outline.containers()
    in_container = outline.within(containers)
    in_densest = outline.within(outline.densest_part())
    headline_is_outside = not containers & outline.with_headline
    for index, block in enumerate(page.blocks):
        element = block.element
        is_headline = index == outline.headline_place
        if element in outline.boilerplate:
            markup_log_odds = _BOILERPLATE_LOG_ODDS
        elif element in in_container:
            markup_log_odds = container_log_odds
        else:
            markup_log_odds = (
                0.0 if is_headline and headline_is_outside else -container_log_odds
            )
        yield markup_log_odds, Features(
            constant=1,
            length=min((len(block.text) // 4).bit_length(), 8) / 8,
            link_share=round(block.link_share * 5) / 5,
            ends_sentence=block.text.endswith(_SENTENCE_ENDS),
            is_prose=element.tag in _PROSE_TAGS,
            is_heading=element.tag in HEADING_TAGS,
            is_headline=is_headline,
            precedes_headline=index < outline.headline_place,
            in_densest_part=element in in_densest,
        )
