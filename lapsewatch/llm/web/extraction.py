"""Extract the main text of web pages by classifying DOM nodes with gradient-boosted trees.

The model predicts the log odds that each node contains main text. These predictions can be inconsistent, so each
page is decoded jointly: the result is the most likely selection that includes the ancestors of every selected node.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewatch.errors import InputError
from lapsewatch.llm.cluster import Batches, map_batches, prepare_workers
from lapsewatch.llm.vectors import mix64
from lapsewatch.llm.web.boosted_trees import BoostedTrees, fit_boosted_trees
from lapsewatch.llm.web.dom import Forest
from lapsewatch.llm.web.layouts import MAIN_LETTER, PageLayout
from lapsewatch.llm.web.node_features import NodeArrays
from lapsewatch.llm.words import split_batches_by_bytes

_EXAMPLE_SCHEMA = "lot bigint, features array<float>, is_main boolean, weight double"


@dataclass(frozen=True)
class MainTextExtractor:
    trees: BoostedTrees

    def extract(self, pages: DataFrame) -> DataFrame:
        """Add or replace `text` with the selected blocks of the full `html`, in order, with HTML entities decoded.

        Whitespace within and between blocks is collapsed to one space. Null or empty HTML and pages without main
        text produce an empty string. Malformed markup is parsed on a best-effort basis. Rows are processed
        independently, so duplicate rows and nulls in other columns do not affect the result.
        """
        prepare_workers(pages.sparkSession)

        @F.arrow_udf("string")
        def extract_main_text(html_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for html in html_batches:
                chunks = split_batches_by_bytes([pa.record_batch({"text": html})])
                texts = [
                    text
                    for chunk in chunks
                    for text in self.texts(chunk["text"].to_pylist())
                ]
                yield pa.array(texts, pa.string())

        return pages.withColumn("text", extract_main_text(F.col("html").cast("string")))

    def texts(self, pages: Sequence[str | None]) -> list[str]:
        forest = Forest.parse(pages)
        nodes = NodeArrays(forest)
        is_selected = decode(forest.parents, self.trees.logits(nodes.features()))
        page_indices = np.cumsum(nodes.is_root) - 1
        page_texts: list[list[str]] = [[] for _ in pages]
        for node, text in forest.texts.items():
            page_texts[page_indices[node]].append(text if is_selected[node] else " ")
        return [" ".join("".join(texts).split()) for texts in page_texts]


def fit_extractor(
    pages: DataFrame,
    max_pages: int = 300,
    layouts: int = 3000,
    max_nodes: int = 60_000,
    seed: int = 0,
) -> MainTextExtractor:
    """Train the extractor without manual labels, on at most `max_nodes` nodes from crawled and synthetic pages.

    About `max_pages` rows are sampled from `pages`; those with exactly one `<article>` are labelled from that
    markup. `layouts` synthetic pages are added to cover sites that do not use such markup.
    """
    hashed_df = pages.select(
        F.xxhash64("page_id", "html", F.lit(seed)).alias("lot"),
        F.col("html").cast("string"),
    )
    sample_df = hashed_df.filter(
        F.pmod("lot", F.lit(max(pages.count(), 1))) < max_pages
    )
    seeds_df = pages.sparkSession.range(seed * layouts, (seed + 1) * layouts)
    synthetic_df = map_batches(seeds_df, _synthetic_examples, _EXAMPLE_SCHEMA)
    examples_df = map_batches(sample_df, _examples_from_crawl, _EXAMPLE_SCHEMA).union(
        synthetic_df
    )
    train_set = examples_df.orderBy("lot").limit(max_nodes).toArrow()
    if not train_set.num_rows:
        raise InputError("No page marks up its article, and no layouts were asked for.")
    inputs = (
        train_set["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(train_set.num_rows, -1)
        .T
    )
    labels = train_set["is_main"].to_numpy()
    weights = train_set["weight"].to_numpy()
    return MainTextExtractor(
        fit_boosted_trees(
            np.ascontiguousarray(inputs), labels, weights / weights.mean(), seed=seed
        )
    )


def decode(parents: Sequence[int], logits: np.ndarray) -> list[bool]:
    """Return the node mask that maximises the sum of logits, subject to each selected node's parent being selected."""
    gains = logits.tolist()
    for node in reversed(range(len(gains))):
        if gains[node] > 0 and parents[node] >= 0:
            gains[parents[node]] += gains[node]
    is_selected: list[bool] = []
    for parent, gain in zip(parents, gains):
        is_selected.append(gain > 0 and (parent < 0 or is_selected[parent]))
    return is_selected


def _examples_from_crawl(batches: Batches) -> Batches:
    for chunk in split_batches_by_bytes(batches, "html"):
        nodes = NodeArrays(Forest.parse(chunk["html"].to_pylist()))
        yield _build_examples(nodes, nodes.marked_main_text(), chunk["lot"].to_numpy())


def _synthetic_examples(batches: Batches) -> Batches:
    for seeds in (
        chunk
        for batch in batches
        for chunk in np.array_split(batch["id"].to_numpy(), len(batch) // 200 + 1)
    ):
        nodes = NodeArrays(
            Forest.parse(PageLayout(seed).html() for seed in seeds.tolist())
        )
        is_main_text = nodes.of_texts(
            [MAIN_LETTER in text for text in nodes.forest.texts.values()]
        )
        yield _build_examples(nodes, is_main_text, seeds)


def _build_examples(
    nodes: NodeArrays, is_main_text: np.ndarray, page_keys: np.ndarray
) -> pa.RecordBatch:
    """Build training examples from the non-empty nodes of pages with labelled main text. Longer texts get more weight."""
    is_main = nodes.within(is_main_text) > 0
    char_counts = nodes.within(nodes.own_chars)
    features = nodes.features()
    sampling_keys = mix64(
        mix64(page_keys)[np.cumsum(nodes.is_root) - 1]
        + (nodes.index - nodes.roots).astype(np.uint64)
    )
    feature_lists = pa.ListArray.from_arrays(
        np.arange(0, features.size + 1, len(features)), features.T.ravel()
    )
    columns = {
        "lot": sampling_keys.view(np.int64),
        "features": feature_lists,
        "is_main": is_main,
        "weight": np.cbrt(char_counts),
    }
    return pa.record_batch(columns).filter(is_main[nodes.roots] & (char_counts > 0))
