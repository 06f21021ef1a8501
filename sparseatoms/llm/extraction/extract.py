"""Extract main text from a DataFrame of pages. Each task labels its own pages, with no shuffle."""

from __future__ import annotations

from functools import cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from sparseatoms.llm.batches import apply_to_texts
from sparseatoms.llm.extraction.labeller import BLOCK_SEPARATOR, BlockLabeller
from sparseatoms.llm.extraction.layouts import generate_synthetic_pages
from sparseatoms.llm.extraction.page import Page


@cache
def standard_labeller(n_pages: int = 8_000, seed: int = 0) -> BlockLabeller:
    """Train a labeller on `n_pages` synthetic pages. Takes about 30 s and is cached per process."""
    return BlockLabeller.fit(generate_synthetic_pages(n_pages, seed), seed=seed)


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Add the main content of `html` as `text`, and its length in code points as `n_chars`.

    The labeller runs bidirectionally over a page's blocks and keeps the article content, dropping
    menus, headers, footers, sidebars, notices, ads, forms and reader comments. Blocks are joined in
    document order with a blank line. Scripts, styles and hidden elements are always excluded.

    A null page is treated as empty, and a page with no article yields an empty string. Malformed
    markup is parsed on a best-effort basis, with no limit on page length or depth. Each input row,
    including duplicates, yields one output row. Existing `text` and `n_chars` are overwritten.
    """
    extract = partial(main_texts, labeller)
    text = apply_to_texts(pages.sparkSession, "html", lambda: extract, "string")
    return pages.withColumn("text", text).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def main_texts(labeller: BlockLabeller, htmls: pa.Array) -> pa.Array:
    pages = [Page(html) for html in htmls.to_pylist()]
    is_main = iter((labeller.scores(pages) > 0).tolist())
    texts = [
        BLOCK_SEPARATOR.join([text for text in page.texts if next(is_main)])
        for page in pages
    ]
    return pa.array(texts, pa.string())
