"""Main-text extraction with a linear-chain conditional random field (CRF) over page blocks."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.llm import crf
from farpoint.llm.batches import RaggedArray, slice_texts, sanitize_text
from farpoint.llm.learning import Weights, fit, scatter_add
from farpoint.llm.web.blocks import parse_page
from farpoint.llm.web.examples import LabelledPage
from farpoint.llm.web.features import extract_block_features

_BATCH_PAGES = 64
_WEIGHT_DECAY = 0.05


@dataclass(frozen=True)
class BlockClassifier:
    """A feature vocabulary and CRF weights. Index 0 is reserved for unknown features."""

    feature_numbers: dict[str, int]
    weights: Weights

    def main_texts(self, html_docs: Sequence[str]) -> list[str]:
        """Return each page's main-text blocks, selected by Viterbi decoding and joined by spaces."""
        pages = [parse_page(markup) for markup in html_docs]
        block_features = [
            features for page in pages for features in extract_block_features(page)
        ]
        scores = _block_scores(
            self.weights, _encode_features(block_features, self.feature_numbers)
        )
        emissions = RaggedArray.of_lengths(scores, [len(page.blocks) for page in pages])
        labels = RaggedArray(
            crf.viterbi(emissions, self.weights["transitions"]), emissions.offsets
        )
        return [
            " ".join(
                block.text for block in compress(page.blocks, labels.row(page_index))
            )
            for page_index, page in enumerate(pages)
        ]


def train_classifier(
    examples: Sequence[LabelledPage], steps: int = 400, seed: int = 0
) -> BlockClassifier:
    """Train the CRF on labelled pages by maximizing their conditional likelihood."""
    page_features = [extract_block_features(page) for page, _ in examples]
    block_features = [block for blocks in page_features for block in blocks]
    if not block_features:
        raise ValueError("the labelled pages have no text to learn from")
    doc_freq = Counter(
        name for blocks in page_features for name in set().union(*blocks)
    )
    # Features that occur on only one page would just overfit to that page.
    feature_names = sorted(
        name for name, count in doc_freq.items() if count > min(1, len(examples) - 1)
    )
    vocabulary = {name: index for index, name in enumerate(feature_names, 1)}
    features = _encode_features(block_features, vocabulary)
    labels = np.array([label for _, is_main in examples for label in is_main], np.int64)
    page_blocks = RaggedArray.of_lengths(
        np.arange(len(labels)), [len(is_main) for _, is_main in examples]
    )
    rng = np.random.default_rng(seed)

    def compute_gradients(weights: Weights) -> Weights:
        batch_blocks = page_blocks.take(rng.integers(0, len(examples), _BATCH_PAGES))
        batch_features = features.take(batch_blocks.values)
        emissions = RaggedArray(
            _block_scores(weights, batch_features), batch_blocks.offsets
        )
        batch_labels = labels[batch_blocks.values]
        emission_grads, transition_grads = crf.loss_gradients(
            emissions, weights["transitions"], batch_labels
        )
        feature_grads = scatter_add(
            batch_features.values,
            emission_grads[batch_features.owners],
            len(vocabulary) + 1,
        )
        feature_grads += _WEIGHT_DECAY * weights["features"]
        feature_grads[0] = 0
        return {"features": feature_grads, "transitions": transition_grads}

    initial_weights = {
        "features": np.zeros((len(vocabulary) + 1, 2)),
        "transitions": np.zeros((2, 2)),
    }
    return BlockClassifier(
        vocabulary, fit(initial_weights, compute_gradients, steps, rate=0.2)
    )


def extract_main_text(pages_df: DataFrame, classifier: BlockClassifier) -> DataFrame:
    """Return ``page_id``, ``url``, the article ``text`` extracted from ``html``, and ``n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and reader comments are
    removed. The text is empty if the html is null or has no article, and a block whose labels tie
    is excluded. Each input row produces one output row, without a shuffle. Null and duplicate ids
    and urls pass through, and other columns are ignored regardless of name. Very large pages are
    not truncated, and an empty input returns no rows.
    """

    @F.arrow_udf("string")
    def extract(html_docs: pa.Array) -> pa.Array:
        chunks = (
            classifier.main_texts(html_docs[row_slice].to_pylist())
            for row_slice in slice_texts(html_docs)
        )
        return pa.chunked_array(chunks, pa.string()).combine_chunks()

    extracted_df = pages_df.select(
        "page_id", "url", extract(sanitize_text("html")).alias("text")
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def _encode_features(
    block_features: Sequence[Sequence[str]], vocabulary: dict[str, int]
) -> RaggedArray:
    feature_ids = np.array(
        [vocabulary.get(name, 0) for block in block_features for name in block],
        np.int64,
    )
    return RaggedArray.of_lengths(feature_ids, [len(block) for block in block_features])


def _block_scores(weights: Weights, features: RaggedArray) -> np.ndarray:
    return np.add.reduceat(weights["features"][features.values], features.offsets[:-1])
