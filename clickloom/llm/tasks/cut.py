"""Classify a page's blocks as content or boilerplate using a minimum graph cut."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from itertools import compress

import pyarrow as pa

from clickloom.llm.tasks.html import Block, Element, Page
from clickloom.llm.tasks.layout import (
    BOILERPLATE,
    CONTENT,
    DOUBTFUL,
    UNLIKELY,
    UNMARKED,
    extract_block_features,
)
from clickloom.llm.tasks.text import Batches

Edge = tuple[int, int, int]

# Log odds for each markup label, added to the log odds from a block's features.
_MARKUP_ODDS = {
    BOILERPLATE: -20.0,
    UNLIKELY: -5.5,
    DOUBTFUL: -1.0,
    UNMARKED: 0.0,
    CONTENT: 1.0,
}

# Scale factor for converting log odds to integer capacities.
_CAPACITY_SCALE = 100


def solve_min_cut(excess: Sequence[int], edges: Iterable[Edge]) -> list[bool]:
    """Return whether each node is on the source side of a minimum cut. Ties favour the source.

    A node's excess is its capacity from the source minus its capacity to the sink. Edges are
    undirected. The maximum flow is found by repeatedly pushing excess along shortest paths.
    """
    excess = list(excess)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    while True:
        bfs_order = [node for node, amount in enumerate(excess) if amount < 0]
        dist_to_sink = dict.fromkeys(bfs_order, 0)
        for node in bfs_order:
            for predecessor in residual[node]:
                if predecessor not in dist_to_sink and residual[predecessor][node]:
                    dist_to_sink[predecessor] = dist_to_sink[node] + 1
                    bfs_order.append(predecessor)
        if all(excess[node] <= 0 for node in bfs_order):
            return [node not in dist_to_sink for node in range(len(excess))]
        for node in reversed(bfs_order):
            for neighbor, residual_capacity in residual[node].items():
                if (
                    excess[node] > 0
                    and dist_to_sink.get(neighbor) == dist_to_sink[node] - 1
                ):
                    flow = min(excess[node], residual_capacity)
                    excess[node] -= flow
                    excess[neighbor] += flow
                    residual[node][neighbor] -= flow
                    residual[neighbor][node] += flow


def smoothness_edges(blocks: Sequence[Block], strength: float) -> Iterator[Edge]:
    """Yield edges between consecutive blocks, with higher capacity for those closer in the DOM.

    Siblings with the same tag are also connected across intervening blocks, such as adverts.
    """
    last_index: dict[tuple, int] = {}
    for i, block in enumerate(blocks):
        if i:
            distance = _tree_distance(blocks[i - 1].element, block.element)
            yield i - 1, i, round(_CAPACITY_SCALE * strength * 2 / max(distance, 2))
        sibling_key = block.element.parent, block.element.tag
        if last_index.get(sibling_key, i) < i - 1:
            yield last_index[sibling_key], i, round(_CAPACITY_SCALE * strength / 2)
        last_index[sibling_key] = i


def _tree_distance(a: Element, b: Element) -> int:
    distance = 0
    while a is not b:
        a, b = (a.parent, b) if a.depth > b.depth else (a, b.parent)
        distance += 1
    return distance


def extract_main_blocks(
    html: str, weights: Sequence[float], smoothness: float
) -> tuple[list[str], int]:
    """Return the texts of the blocks classified as content, and the total block count."""
    page = Page(html)
    labels, features = extract_block_features(page)
    logits = (
        sum(compress(weights, x)) + _MARKUP_ODDS[label]
        for label, x in zip(labels, features)
    )
    # Drop the edges of blocks marked up as boilerplate so they do not penalise their neighbours.
    edges = (
        (u, v, capacity)
        for u, v, capacity in smoothness_edges(page.blocks, smoothness)
        if BOILERPLATE not in (labels[u], labels[v])
    )
    is_content = solve_min_cut(
        [round(_CAPACITY_SCALE * logit) for logit in logits], edges
    )
    return [block.text for block in compress(page.blocks, is_content)], len(page.blocks)


def extract_pages(weights: Sequence[float], smoothness: float, pages: pa.Array) -> dict:
    """Extract each page's main ``text``, along with its total and retained block counts."""
    content, n_blocks = zip(
        *(extract_main_blocks(html, weights, smoothness) for html in pages.to_pylist())
    )
    return {
        "text": pa.array(["\n".join(texts) for texts in content], pages.type),
        "n_blocks": pa.array(n_blocks),
        "n_kept_blocks": pa.array([len(texts) for texts in content]),
    }


def count_marked_blocks(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Count the blocks marked up as content and as boilerplate for each feature combination."""
    counts: Counter[tuple] = Counter()
    for batch in batches:
        for html in batch["text"]:
            counts.update(zip(*extract_block_features(Page(html.as_py()))))
    rows = [
        {"traits": features, "is_content": label == CONTENT, "n_blocks": count}
        for (label, features), count in counts.items()
        if label not in (UNMARKED, DOUBTFUL)
    ]
    if rows:
        yield pa.RecordBatch.from_pylist(rows)
