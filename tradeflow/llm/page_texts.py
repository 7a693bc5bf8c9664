"""Main text of HTML pages by boosted trees over their nodes.

The trees give every node log odds of belonging to the article. Decoding takes
the best choice without contradictions: nothing inside a dropped node is kept,
and no node is kept without any of its content. The trees learn
from generated pages of many layouts, where each text's role is known.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tradeflow.llm.boosted_trees import BoostedTrees
from tradeflow.llm.page_nodes import Page, joined_text, node_features, read_page
from tradeflow.llm.training_pages import MARK, training_page
from tradeflow.llm.words import slices

TRAINING_PAGES = 1500
# Pages whose nodes are scored together.
PAGES_AT_ONCE = 200


def node_labels(page: Page) -> np.ndarray:
    """1 for marked texts and what holds them."""
    marked = np.concatenate([[0], np.cumsum([bool(t) and MARK in t for t in page.text])])
    end = np.array(page.end)
    return (marked[end] > marked[np.arange(len(end))]).astype(np.int64)


@lru_cache(maxsize=1)
def page_model() -> BoostedTrees:
    """The trees, trained once per process on the same generated pages."""
    random = np.random.default_rng(3)
    pages = [read_page(training_page(random)) for _ in range(TRAINING_PAGES)]
    return BoostedTrees().fit(np.concatenate([node_features(p) for p in pages]),
                              np.concatenate([node_labels(p) for p in pages]))


def decode(page: Page, log_odds: np.ndarray) -> np.ndarray:
    """Which nodes to keep: the likeliest choice where a kept node's ancestors
    are kept, and one of its children if it has any."""
    value, parent = log_odds.tolist(), page.parent
    gain, best, choice = [0.0] * len(value), [-np.inf] * len(value), [0] * len(value)
    for at in range(len(value) - 1, 0, -1):
        if choice[at]:
            value[at] += gain[at] if best[at] > 0 else best[at]
        above = parent[at]
        gain[above] += max(value[at], 0.0)
        if value[at] > best[above]:
            best[above], choice[above] = value[at], at
    kept = [True]
    for at in range(1, len(value)):
        above = parent[at]
        kept.append(kept[above] and (value[at] > 0 or above > 0 and choice[above] == at and best[above] <= 0))
    return np.array(kept)


def extract_texts(pages: list[str], model: BoostedTrees) -> list[str]:
    out = []
    for start in range(0, len(pages), PAGES_AT_ONCE):
        read = [read_page(html) for html in pages[start:start + PAGES_AT_ONCE]]
        ends = np.cumsum([len(p.tag) for p in read])
        odds = model.log_odds(np.concatenate([node_features(p) for p in read]))
        out += [joined_text(p, decode(p, own)) for p, own in zip(read, np.split(odds, ends[:-1]), strict=True)]
    return out


def page_texts(pages: DataFrame) -> DataFrame:
    """Per row of pages (page_id, url, html): page_id, url, text, n_chars.

    text is the article: without menus, headers, footers, side columns,
    notices, adverts, forms, scripts, styles and readers' comments. Character
    references are decoded, white space becomes one space, blocks are joined by
    one. Null and empty pages have an empty text. n_chars counts code points.
    Other columns are ignored; repeated rows stay.
    """
    # A few hundred kilobytes, whatever the pages.
    model = page_model()

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "html"):
                texts = extract_texts([html or "" for html in part.column("html").to_pylist()], model)
                yield pa.RecordBatch.from_arrays(
                    [part.column("page_id").cast(pa.int64()), part.column("url"), pa.array(texts, pa.string()),
                     pa.array([len(t) for t in texts], pa.int64())], ["page_id", "url", "text", "n_chars"])

    return pages.select("page_id", "url", "html").mapInArrow(
        extract, "page_id long, url string, text string, n_chars long")
