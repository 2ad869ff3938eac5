"""Main-text extraction from web pages using the tree model in ``content_model``."""

from __future__ import annotations

from functools import cache, partial
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from payladder.llm import arrays
from payladder.llm.content_model import ContentModel, TrainingSample
from payladder.llm.dom import DomForest, NodeKind
from payladder.llm.layouts import SyntheticPage
from payladder.llm.workers import Batches, map_batches

TRAINING_PAGES = 400

_BATCH_BYTES = 1 << 20
_MIN_COVERAGE = 0.9
_SYNTHETIC_PAGE_COUNT = 600


def train_content_model(
    labelled_df: DataFrame,
    max_pages: int = TRAINING_PAGES,
    max_page_bytes: int = 250_000,
) -> ContentModel:
    """Fit the model on pages that have both ``html`` and ground-truth main ``text``.

    The model is pretrained from neutral weights on synthetic pages from ``layouts``, then fine-tuned on synthetic
    and real pages together. A block is labelled as content if the ground-truth text contains it. At most
    ``max_pages`` pages are collected to the driver, sampled by hash from those of up to ``max_page_bytes``. Rows with
    a null and pages that do not contain their ground-truth text are skipped. If no pages remain, the pretrained model
    is returned.
    """
    eligible_df = labelled_df.select("html", "text").filter(
        f"octet_length(html) + octet_length(text) <= {max_page_bytes:d}"
    )
    sampled_rows = (
        eligible_df.orderBy(F.xxhash64("html", "text")).limit(max_pages).collect()
    )
    labels_by_html = {
        html: labels
        for html, text in sampled_rows
        if (labels := _label_blocks(DomForest([html]), text))
    }
    synthetic_sample, model = _pretrain_on_synthetic_pages()
    if not labels_by_html:
        return model
    real_sample = TrainingSample.of(
        DomForest(labels_by_html),
        [label for labels in labels_by_html.values() for label in labels],
    )
    return model.fitted([synthetic_sample, real_sample], steps=40)


def extract_main_text(
    pages: DataFrame, model: ContentModel, min_probability: float = 0.5
) -> DataFrame:
    """Return ``page_id``, ``url`` and ``text`` for each page, where ``text`` has one predicted content block per line.

    Character references are decoded, and whitespace within a block is collapsed to single spaces. Null or empty HTML
    and pages without content give an empty text. Pages are parsed in full regardless of length or nesting depth, and
    malformed markup is repaired. Ids and URLs are passed through, so they may be null or duplicated. Other columns
    are ignored. Empty input gives an empty result. No shuffle is required.
    """
    input_df = pages.selectExpr(
        "CAST(page_id AS BIGINT) AS page_id",
        "CAST(url AS STRING) AS url",
        "CAST(nvl(CAST(html AS STRING), '') AS BINARY) AS text",
    )
    extract_fn = partial(
        _extract_text_batches, model=model, min_probability=min_probability
    )
    return map_batches(input_df, extract_fn, "page_id bigint, url string, text string")


@cache
def _pretrain_on_synthetic_pages() -> tuple[TrainingSample, ContentModel]:
    pages = [SyntheticPage(seed) for seed in range(_SYNTHETIC_PAGE_COUNT)]
    forest = DomForest(page.html for page in pages)
    page_indices = forest.page[forest.leaves]
    labels = [
        1 if text in pages[i].article else -1
        for text, i in zip(forest.texts, page_indices, strict=True)
    ]
    synthetic_sample = TrainingSample.of(forest, labels)
    return synthetic_sample, ContentModel.neutral().fitted(
        [synthetic_sample], steps=100
    )


def _label_blocks(page: DomForest, text: str) -> list[int]:
    """Label each block as 1 (content), -1 (boilerplate) or 0 (unknown).

    Returns an empty list if the page covers too little of ``text``. A block is unknown if it is a heading missing
    from the text, or if it occurs in the text but more often in the page, such as a menu entry that is also a word
    in the article.
    """
    article = " ".join(text.split())
    page_text = " ".join(page.texts)
    article_counts, page_counts = (
        np.array([source.count(block) for block in page.texts], int)
        for source in (article, page_text)
    )
    if not article or (page.chars[page.leaves] + 1)[
        article_counts > 0
    ].sum() < _MIN_COVERAGE * len(article):
        return []
    is_heading = np.isin(
        page.kind[page.parent[page.leaves]], (NodeKind.HEADLINE, NodeKind.HEADING)
    )
    return np.where(
        article_counts >= page_counts,
        1,
        np.where(is_heading | (article_counts > 0), 0, -1),
    ).tolist()


def _extract_text_batches(
    batches: Batches, model: ContentModel, min_probability: float
) -> Batches:
    for batch in arrays.split_batches(batches, _BATCH_BYTES):
        forest = DomForest(
            html.decode(errors="replace") for html in batch["text"].to_pylist()
        )
        is_content = model.marginals(forest) >= min_probability
        blocks = list(compress(forest.texts, is_content))
        page_offsets = forest.page[forest.leaves[is_content]].searchsorted(
            np.arange(len(batch) + 1)
        )
        texts = pa.array(
            ["\n".join(blocks[start:end]) for start, end in pairwise(page_offsets)],
            pa.string(),
        )
        yield batch.drop_columns("text").append_column("text", texts)
