"""The main text of web pages, without everything that stands around it.

A page is a chain of leaf blocks. A linear-chain conditional random field,
learnt from labelled pages, scores each block by the elements around it and by
how its text looks, and each step from one block to the next. Viterbi's
algorithm finds the best labelling of the whole page.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .html_blocks import Block, leaf_blocks
from .page_layouts import labelled_pages
from .texts import slices

STEPS = 200
RIDGE = 1e-5
MEMORY = (0.9, 0.999)  # how long the steps' means of slopes and squared slopes last


def block_features(blocks: list[Block]) -> list[frozenset[str]]:
    """What speaks for or against each block of a page."""
    whole = any(block.element.features & {"in article", "in main"} for block in blocks)
    out = []
    for block in blocks:
        text, around = block.text, block.element.features
        linked = block.linked / len(text)
        length = f"length {min(len(text).bit_length(), 10)}"
        looks = {
            "any", length, f"leaf {block.element.tag}", f"leaf {block.element.tag} {length}", f"section {block.element.section}",
            "all linked" if linked > 0.8 else "part linked" if linked > 0.2 else "not linked",
            "sentence" if text[-1] in ".!?:\"'”»" else "no sentence", f"commas {min(text.count(','), 3)}",
        }
        if "©" in text:
            looks.add("copyright")
        if whole and not around & {"in article", "in main"}:
            looks.add("outside")
        out.append(around | block.element.names | looks)
    return out


@dataclass
class BlockChain:
    """Weights of the features for main text, and of each step between other (0) and main text (1)."""

    weights: dict[str, float]
    steps: list[list[float]]

    def label(self, pages: list[frozenset[str]]) -> list[bool]:
        """Viterbi's algorithm: whether each block is main text in the best labelling of the page."""
        if not pages:
            return []
        other = main = 0.0
        origins = []
        for features in pages:
            score = sum(self.weights.get(f, 0.0) for f in features)
            (oo, om), (mo, mm) = self.steps if origins else ((0.0, 0.0), (0.0, 0.0))
            origins.append((main + mo > other + oo, main + mm > other + om))
            other, main = max(other + oo, main + mo), max(other + om, main + mm) + score
        labels = [main > other]
        for origin in reversed(origins[1:]):
            labels.append(origin[labels[-1]])
        return labels[::-1]


def fit_chain(pages: list[str]) -> BlockChain:
    """Learn from labelled pages, by the likelihood of their labels as a whole."""
    read = [blocks for page in pages if (blocks := leaf_blocks(page))]
    read.sort(key=len, reverse=True)  # the pages that go on at a place stand first
    features = [block_features(blocks) for blocks in read]
    names = sorted({f for page in features for block in page for f in block})
    number = {name: k for k, name in enumerate(names)}
    longest = len(read[0])
    alive = np.array([sum(len(page) > t for page in read) for t in range(longest)])

    # Flat lists, place by place: which feature stands at which block, and each block's label.
    cells, columns, truth = [], [], []
    for t in range(longest):
        for p in range(alive[t]):
            columns += [number[f] for f in features[p][t]]
            cells += [len(truth)] * len(features[p][t])
            truth.append(bool(read[p][t].element.main))
    cells, columns, truth = np.array(cells), np.array(columns), np.array(truth)
    starts = np.concatenate([[0], np.cumsum(alive)])
    at = [slice(starts[t], starts[t + 1]) for t in range(longest)]

    seen = np.zeros((2, 2))
    for t in range(1, longest):
        np.add.at(seen, (truth[at[t - 1]][: alive[t]].astype(int), truth[at[t]].astype(int)), 1)

    theta = np.zeros(len(names) + 4)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, STEPS + 1):
        steps = theta[-4:].reshape(2, 2)
        scores = np.zeros((len(truth), 2))
        scores[:, 1] = np.bincount(cells, theta[columns], len(truth))
        # Log weights of all labellings up to a block, and from it to the end.
        ahead, behind = scores.copy(), np.zeros_like(scores)
        for t in range(1, longest):
            ahead[at[t]] += np.logaddexp.reduce(ahead[at[t - 1]][: alive[t], :, None] + steps, axis=1)
        for t in range(longest - 1, 0, -1):
            behind[at[t - 1]][: alive[t]] = np.logaddexp.reduce(steps + (scores + behind)[at[t]][:, None, :], axis=2)
        total = np.logaddexp.reduce(ahead + behind, axis=1)
        wrong = np.exp(ahead[:, 1] + behind[:, 1] - total) - truth
        slope = np.concatenate([np.bincount(columns, wrong[cells], len(names)), -seen.ravel()])
        for t in range(1, longest):
            pair = ahead[at[t - 1]][: alive[t], :, None] + steps + (scores + behind)[at[t]][:, None, :]
            slope[-4:] += np.exp(pair - total[at[t]][:, None, None]).sum(axis=0).ravel()
        slope = slope / len(truth) + RIDGE * theta
        mean += (1 - MEMORY[0]) * (slope - mean)
        square += (1 - MEMORY[1]) * (slope**2 - square)
        theta -= 0.1 * (mean / (1 - MEMORY[0] ** step)) / (np.sqrt(square / (1 - MEMORY[1] ** step)) + 1e-8)
    return BlockChain(dict(zip(names, theta.tolist())), theta[-4:].reshape(2, 2).tolist())


def main_text(html: str, chain: BlockChain) -> str:
    blocks = leaf_blocks(html)
    return " ".join(block.text for block, main in zip(blocks, chain.label(block_features(blocks))) if main)


def extract_main_text(pages: DataFrame, labelled: list[str] | None = None) -> DataFrame:
    """``page_id, url, text, n_chars`` of each row of ``pages`` (``page_id, url, html``).

    ``text`` joins the blocks of the main text by one blank; it is empty where
    a page has none or ``html`` is NULL. Repeated rows and NULL ids or
    addresses stay as they are. ``labelled`` gives other pages to learn from,
    a few thousand at most, marked as in :mod:`.page_layouts`.
    """
    chain = fit_chain(labelled if labelled is not None else labelled_pages())
    shared = pages.sparkSession.sparkContext.broadcast(chain)
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.coalesce("html", F.lit("")).alias("html"), F.col("url").cast("string").alias("url")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            texts = [main_text(html, shared.value) for html in part.column(1).to_pylist()]
            yield pa.RecordBatch.from_pydict({"page_id": part.column(0), "url": part.column(2), "text": texts})

    found = rows.mapInArrow(run, "page_id long, url string, text string")
    return found.select("*", F.length("text").cast("long").alias("n_chars"))
