"""Train the node classifier on a bounded sample of pages and extract the main text of every page.

The model predicts the log-odds that each node contains main text. Nodes are then selected jointly,
so that no node is kept if an ancestor is dropped. Extraction is a single pass with no shuffle.
"""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotveil.llm.arrays import build_list_array, slice_by_bytes
from plotveil.llm.extraction.boosting import BoostedTrees, fit_trees
from plotveil.llm.extraction.dom import Forest, NodeKind
from plotveil.llm.extraction.features import (
    FIRST_SHAPE_FEATURE,
    landmark_rank,
    node_features,
)
from plotveil.llm.extraction.hints import BOILERPLATE, Hint
from plotveil.llm.extraction.labels import label_from_ground_truth, label_from_markup
from plotveil.llm.extraction.variants import generate_variants
from plotveil.llm.frames import named, unnest_row, to_utf8_bytes, nest_row

# Each training page is also used at a lower weight with its landmarks masked, and with all hints
# but `HIDDEN` masked. This teaches the model to find the article on pages without semantic markup.
_HINT_MASK_WEIGHTS = {~Hint(0): 4.0, BOILERPLATE: 1.0, Hint.HIDDEN: 1.0}
_N_SHAPE_SWAPS = 2
_N_VARIANTS = 3
_EXAMPLE_COLUMNS = ["features", "holds_main_text", "weight"]


def _decode_texts(texts: pa.Array) -> list[str]:
    return [
        text.decode(errors="replace").removeprefix("\ufeff")
        for text in texts.to_pylist()
    ]


def _build_example_batch(
    features: np.ndarray, targets: np.ndarray, weights: np.ndarray
) -> pa.RecordBatch:
    feature_vectors = build_list_array(
        np.full(len(weights), len(features)), features.T.ravel()
    )
    return pa.record_batch([feature_vectors, targets, weights], _EXAMPLE_COLUMNS)


def _generate_examples(
    pages: pa.RecordBatch, nodes_per_page: int
) -> Iterator[pa.RecordBatch]:
    """Yield original and augmented examples from up to `nodes_per_page` evenly spaced nodes."""
    forest = Forest(_decode_texts(pages["html"]))
    if "answer" in pages.column_names:
        is_main, confidence = label_from_ground_truth(
            forest, _decode_texts(pages["answer"])
        ), np.ones(len(forest))
    else:
        is_main, confidence = label_from_markup(forest)
    root = forest.roots[forest.page]
    offset = np.arange(len(forest)) - root
    page_size = forest.end[root] - root
    sampled_nodes = np.flatnonzero(offset * nodes_per_page % page_size < nodes_per_page)
    has_main_text = forest.subtree_sum(is_main) > 0

    def build_batch(
        features: np.ndarray, nodes: np.ndarray, weight: float
    ) -> pa.RecordBatch:
        return _build_example_batch(
            features[:, nodes], has_main_text[nodes], weight * confidence[nodes]
        )

    for hint_mask, weight in _HINT_MASK_WEIGHTS.items():
        yield build_batch(node_features(forest, hint_mask), sampled_nodes, weight)

    # Where the markup is explicit, add examples with the shape features of other nodes on the same
    # page. Otherwise the model could drop lists in articles because all training lists were menus.
    features = node_features(forest)
    shape_rows = slice(FIRST_SHAPE_FEATURE, None)
    is_explicit = forest.page_max(landmark_rank(forest.hints)) > 1
    is_boilerplate = forest.hints & BOILERPLATE != 0
    is_explicit |= is_boilerplate[forest.nearest(is_boilerplate)] & ~has_main_text
    for _ in range(_N_SHAPE_SWAPS):
        features[shape_rows] = features[
            shape_rows, root + (offset + page_size // (_N_SHAPE_SWAPS + 1)) % page_size
        ]
        yield build_batch(features, sampled_nodes[is_explicit[sampled_nodes]], 1.0)

    variants, is_main = generate_variants(forest, is_main, _N_VARIANTS)
    if len(variants):
        targets = variants.subtree_sum(is_main) > 0
        yield _build_example_batch(
            node_features(variants), targets, np.ones(len(variants))
        )


def fit_extractor(
    pages: DataFrame,
    *,
    html_column: str = "html",
    answer_column: str | None = None,
    sample_pages: int = 512,
    nodes_per_page: int = 256,
    n_trees: int = 24,
    depth: int = 5,
) -> BoostedTrees:
    """Train on up to `sample_pages` pages, sampled by hash, and `nodes_per_page` nodes per page.

    `answer_column` optionally holds each page's ground-truth main text; pages where it is null are
    ignored. If it is omitted, labels are derived from the markup. Each page is also augmented with
    three short synthetic variants (see `variants`). With no training pages, the result is an empty
    model that extracts no text.
    """
    columns = [to_utf8_bytes(html_column).alias("html")]
    if answer_column:
        pages = pages.filter(named(answer_column).isNotNull())
        columns.append(to_utf8_bytes(answer_column).alias("answer"))
    pages = (
        pages.select(*columns)
        .filter("length(html) > 0")
        .withColumn("draw", F.xxhash64("html"))
    )
    # Sample on the hashes alone, so that only the sampled pages are shuffled.
    hashes_df = pages.select("draw").distinct().orderBy("draw").limit(sample_pages)
    sample_df = pages.join(F.broadcast(hashes_df), "draw").dropDuplicates(["draw"])

    def featurize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["html"]):
                yield from _generate_examples(batch[chunk], nodes_per_page)

    schema = "features array<float>, holds_main_text boolean, weight double"
    examples = sample_df.mapInArrow(featurize, schema).toArrow()
    if not len(examples):
        return BoostedTrees(*np.zeros((3, 0, 1), int))
    features = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(examples), -1)
    )
    # Deduplicating also sorts the examples, which makes their order independent of partitioning.
    dataset = np.column_stack(
        (features, examples["holds_main_text"], examples["weight"])
    )
    dataset, counts = np.unique(dataset.astype(np.float32), axis=0, return_counts=True)
    return fit_trees(
        dataset[:, :-2].T, dataset[:, -2], dataset[:, -1] * counts, n_trees, depth
    )


def choose_nodes(parents: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
    """Return a mask of the most likely node set that includes the parent of every selected node.

    A root is its own parent. The bottom-up pass computes each node's gain as its log-odds plus the
    positive gains of its children. The top-down pass selects a node if its gain is positive and its
    parent is selected. Strong evidence in descendants can therefore outweigh an uncertain
    container, while a container that is clearly boilerplate is pruned with its whole subtree.
    """
    gains = log_odds.tolist()
    edges = list(enumerate(parents.tolist()))
    for node, parent in reversed(edges):
        if gains[node] > 0 and node != parent:
            gains[parent] += gains[node]
    is_selected = [gain > 0 for gain in gains]
    for node, parent in edges:
        is_selected[node] &= is_selected[parent]
    return np.array(is_selected, bool)


def predict_main_texts(pages: list[str], model: BoostedTrees) -> list[str]:
    """Return the main text of each page, one block per line."""
    forest = Forest(pages)
    is_selected = choose_nodes(forest.parent, model.log_odds(node_features(forest)))
    runs = np.flatnonzero(is_selected & (forest.kind == NodeKind.TEXT)).tolist()
    lines_by_page = [[] for _ in pages]
    for block, block_runs in groupby(runs, forest.block.get):
        if line := forest.line(block_runs):
            lines_by_page[forest.page[block]].append(line)
    return ["\n".join(lines) for lines in lines_by_page]


def extract_main_text(
    pages: DataFrame, model: BoostedTrees, *, html_column: str = "html"
) -> DataFrame:
    """Add a `text` column with each page's article blocks in document order, joined by newlines.

    Character references are decoded, and whitespace and `<br>` within a block collapse to a single
    space. Null pages, empty pages and pages without main text yield an empty string. Rows are
    processed independently, so duplicates are preserved and empty input produces empty output. An
    existing `text` column is replaced.
    """

    @F.arrow_udf("string")
    def extract(htmls: pa.Array) -> pa.Array:
        batches = (
            predict_main_texts(_decode_texts(htmls[chunk]), model)
            for chunk in slice_by_bytes(htmls, 1 << 20)
        )
        return pa.concat_arrays([pa.array(texts, pa.string()) for texts in batches])

    return unnest_row(
        nest_row(pages, extract(to_utf8_bytes(html_column)).alias("text")),
        {"text": F.col("text")},
    )
