"""Labelled training pages, built from annotations or synthesized from crawled paragraphs."""

from __future__ import annotations

import random
from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farpoint.llm.batches import map_text_batches, sanitize_text
from farpoint.llm.learning import bounded_sample
from farpoint.llm.web.blocks import Page, parse_page
from farpoint.llm.web.layouts import Layout

_PARAGRAPH_CHARS = range(60, 2_000)
_PLACEHOLDER_TEXT = (
    "Some words stand here in place of a paragraph, since the crawl has none to offer. "
    * 4
)


class LabelledPage(NamedTuple):
    """A parsed page with one label per block, true if the block is main text."""

    page: Page
    is_main: Sequence[bool]


def sample_labelled_pages(
    annotated_df: DataFrame, sample_size: int = 400
) -> list[LabelledPage]:
    """Sample up to ``sample_size`` full ``html`` pages, labelled by their ground-truth ``text``."""
    valid_df = annotated_df.filter(F.col("text").isNotNull())
    valid_df = valid_df.select(sanitize_text("html").alias("html"), "text")
    labelled_pages = []
    for markup, text in bounded_sample(valid_df, "html", sample_size).collect():
        page = parse_page(markup)
        remaining_text = f"{' '.join(text.split())} "
        is_main = []
        for block in page.blocks:
            is_main.append(remaining_text.startswith(f"{block.text} "))
            remaining_text = remaining_text.removeprefix(f"{block.text} ")
        labelled_pages.append(LabelledPage(page, is_main))
    return labelled_pages


def synthesize_labelled_pages(
    pages_df: DataFrame, sample_size: int = 200, num_pages: int = 2_500, seed: int = 0
) -> list[LabelledPage]:
    """Synthesize ``num_pages`` pages from the paragraphs of up to ``sample_size`` full pages."""

    def extract_paragraphs(batch: pa.RecordBatch) -> list:
        blocks = (
            block
            for markup in batch["text"].to_pylist()
            for block in parse_page(markup).blocks
        )
        return [[block.text for block in blocks if len(block.text) in _PARAGRAPH_CHARS]]

    sample_df = bounded_sample(
        pages_df.select("page_id", sanitize_text("html")), "page_id", sample_size
    )
    paragraphs_df = map_text_batches(
        sample_df, extract_paragraphs, "text string"
    ).orderBy(F.xxhash64("text"))
    return generate_synthetic_pages(
        [row.text for row in paragraphs_df.limit(num_pages).collect()], num_pages, seed
    )


def generate_synthetic_pages(
    paragraphs: Sequence[str], num_pages: int, seed: int = 0
) -> list[LabelledPage]:
    """Generate labelled pages with random layouts, filled with the given paragraphs."""
    rng, pages = random.Random(seed), []
    for _ in range(num_pages):
        fragments = Layout(paragraphs or [_PLACEHOLDER_TEXT], rng).compose()
        is_main = [
            label for markup, label in fragments for _ in parse_page(markup).blocks
        ]
        pages.append(
            LabelledPage(
                parse_page("".join(markup for markup, _ in fragments)), is_main
            )
        )
    return pages
