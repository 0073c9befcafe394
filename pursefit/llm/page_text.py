"""Main text of web pages, chosen block by block with the whole page in view.

A bidirectional LSTM reads a page's text blocks in order, each as the sum of
vectors for the tags above it and for its hashed words, with how many elements
end and start around it and whether the top heading's element holds it, and says for every block whether it is main text.
Reading both ways lets a block's verdict depend on all that comes before and
after it, so a container needs no telling name.
"""

from __future__ import annotations

import functools
import re
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pursefit.llm.html_blocks import Block, page_blocks
from pursefit.llm.made_pages import PageMaker
from pursefit.llm.tables import corpus_table
from pursefit.llm.words import Known

NAME_VECTORS = 8192
WORD_VECTORS = 16384
SHAPE = 9
INPUT = 24
HIDDEN = 24
TRAINING_PAGES = 4000
ROUNDS = 5
PAGES_A_STEP = 8
RATE = 0.01
BLOCKS_AT_ONCE = 20_000
CACHED = 300_000

_WORD = re.compile(r"\w+")


class Hashed(Known):
    """The vector number of each name."""

    def __init__(self, vectors: int) -> None:
        super().__init__(CACHED)
        self.vectors = vectors

    def __missing__(self, name: str) -> int:
        return self.keep(name, crc32(name.encode()) % self.vectors)


NAMES, WORDS = Hashed(NAME_VECTORS), Hashed(WORD_VECTORS)


def sums(vectors: np.ndarray, rows: list[list[int]]) -> np.ndarray:
    """For each list of vector numbers the sum of those vectors; none is empty."""
    starts = np.cumsum([0, *map(len, rows[:-1])])
    return np.add.reduceat(vectors[np.concatenate(rows)], starts, axis=0)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


class Pages:
    """The blocks of some pages as numbers, in one time-by-page grid."""

    def __init__(self, pages: list[list[Block]]) -> None:
        self.sizes = np.array([len(p) for p in pages])
        blocks = [b for p in pages for b in p]
        self.names = [[NAMES[n] for n in b.path] or [0] for b in blocks]
        self.words = [[WORDS[w] for w in _WORD.findall(b.text.lower())] or [0] for b in blocks]
        size = np.array([len(b.text) for b in blocks])
        linked = np.array([b.linked for b in blocks])
        # The borders to the block before and to the one after.
        borders = np.minimum([(b.left, b.entered) for b in blocks], 6) / 3
        after = np.vstack([borders[1:], [[2, 2]]])
        after[np.cumsum(self.sizes) - 1] = 2
        self.shape = np.column_stack([
            np.log1p(size) / 5, np.minimum(linked / size, 1), size > 80, np.ones(len(blocks)),
            borders, after, [b.headed for b in blocks]])
        self.page = np.repeat(np.arange(len(pages)), self.sizes)
        self.time = np.arange(len(blocks)) - np.repeat(
            np.cumsum(self.sizes) - self.sizes, self.sizes)
        # The other way round each page starts with its last block.
        self.back = np.repeat(self.sizes, self.sizes) - 1 - self.time


class BlockLabeller:
    """The network's weights, its forward pass, and one step of training."""

    def __init__(self, seed: int = 1) -> None:
        rng = np.random.default_rng(seed)

        def normal(*shape: int, scale: float) -> np.ndarray:
            return rng.normal(0, scale, shape).astype("f4")

        gates = 4 * HIDDEN
        self.weights = {
            "names": normal(NAME_VECTORS, INPUT, scale=0.3),
            "words": normal(WORD_VECTORS, INPUT, scale=0.01),
            "shape": normal(SHAPE, INPUT, scale=0.3),
            **{f"in{d}": normal(INPUT, gates, scale=0.2) for d in "fb"},
            **{f"own{d}": normal(HIDDEN, gates, scale=0.2) for d in "fb"},
            **{f"bias{d}": np.zeros(gates, "f4") for d in "fb"},
            "out": normal(2 * HIDDEN + INPUT + 1, 1, scale=0.2)}
        self.moments = {k: [np.zeros_like(w), np.zeros_like(w)] for k, w in self.weights.items()}
        self.steps = 0

    def _read(self, x: np.ndarray, p: Pages, way: str, keep: list | None) -> np.ndarray:
        """Hidden states of one reading direction, a row per block."""
        w, time = self.weights, p.time if way == "f" else p.back
        grid = np.zeros((p.sizes.max(), len(p.sizes), 4 * HIDDEN), "f4")
        grid[time, p.page] = x @ w[f"in{way}"] + w[f"bias{way}"]
        state = cell = np.zeros((len(p.sizes), HIDDEN), "f4")
        states = np.empty((len(grid), len(p.sizes), HIDDEN), "f4")
        for t, given in enumerate(grid):
            z = given + state @ w[f"own{way}"]
            gates = sigmoid(z[:, :3 * HIDDEN])
            new = np.tanh(z[:, 3 * HIDDEN:])
            take, hold, show = np.split(gates, 3, axis=1)
            before, cell = cell, hold * cell + take * new
            if keep is not None:
                keep.append((take, hold, show, new, before, cell, state))
            state = states[t] = show * np.tanh(cell)
        return states[time, p.page]

    def _inputs(self, p: Pages) -> np.ndarray:
        w = self.weights
        share = np.array([1 / len(b) for b in p.words], "f4")[:, None]
        return np.tanh(sums(w["names"], p.names) + sums(w["words"], p.words) * share
                       + p.shape @ w["shape"]).astype("f4")

    def scores(self, p: Pages) -> np.ndarray:
        """Above 0 for every block taken for main text."""
        x = self._inputs(p)
        read = [self._read(x, p, way, None) for way in "fb"]
        return (np.column_stack([*read, x, np.ones(len(x), "f4")]) @ self.weights["out"])[:, 0]

    def learn(self, p: Pages, main: np.ndarray, rate: float) -> None:
        """One step of gradient descent with running moments on labelled pages."""
        w = self.weights
        x = self._inputs(p)
        kept: dict[str, list] = {"f": [], "b": []}
        read = [self._read(x, p, way, kept[way]) for way in "fb"]
        top = np.column_stack([*read, x, np.ones(len(x), "f4")])
        off = ((sigmoid(top @ w["out"])[:, 0] - main) / len(p.sizes)).astype("f4")[:, None]
        slopes = {"out": top.T @ off}
        below = off @ w["out"].T
        into = below[:, 2 * HIDDEN:-1]
        for way, of_state in zip("fb", (below[:, :HIDDEN], below[:, HIDDEN:2 * HIDDEN])):
            time = p.time if way == "f" else p.back
            grid = np.zeros((p.sizes.max(), len(p.sizes), HIDDEN), "f4")
            grid[time, p.page] = of_state
            of_gates = np.zeros((*grid.shape[:2], 4 * HIDDEN), "f4")
            own = np.zeros_like(w[f"own{way}"])
            d_state = d_cell = np.zeros((len(p.sizes), HIDDEN), "f4")
            for t in range(len(grid) - 1, -1, -1):
                take, hold, show, new, before, cell, state = kept[way][t]
                d_state = d_state + grid[t]
                shown = np.tanh(cell)
                d_cell = d_cell + d_state * show * (1 - shown ** 2)
                z = of_gates[t] = np.hstack([
                    d_cell * new * take * (1 - take), d_cell * before * hold * (1 - hold),
                    d_state * shown * show * (1 - show), d_cell * take * (1 - new ** 2)])
                own += state.T @ z
                d_state, d_cell = z @ w[f"own{way}"].T, d_cell * hold
            of_blocks = of_gates[time, p.page]
            slopes |= {f"own{way}": own, f"in{way}": x.T @ of_blocks,
                       f"bias{way}": of_blocks.sum(axis=0)}
            into = into + of_blocks @ w[f"in{way}"].T
        into = into * (1 - x ** 2)
        slopes["shape"] = (p.shape.T @ into).astype("f4")
        met = {}
        for table, rows in (("names", p.names), ("words", p.words)):
            sizes = [len(r) for r in rows]
            part = into / np.array(sizes, "f4")[:, None] if table == "words" else into
            met[table], at = np.unique(np.concatenate(rows), return_inverse=True)
            slopes[table] = np.zeros((len(met[table]), INPUT), "f4")
            np.add.at(slopes[table], at, np.repeat(part, sizes, axis=0))
        self.steps += 1
        for k, slope in slopes.items():
            # Of the vectors only those that these pages hold are moved.
            rows = met.get(k, slice(None))
            mean, square = self.moments[k]
            mean[rows] += 0.1 * (slope - mean[rows])
            square[rows] += 0.01 * (slope ** 2 - square[rows])
            w[k][rows] -= rate * (mean[rows] / (1 - 0.9 ** self.steps)) / (
                np.sqrt(square[rows] / (1 - 0.99 ** self.steps)) + 1e-6)

    def main_blocks(self, pages: list[list[Block]]) -> list[list[Block]]:
        """The blocks of each page that are main text.

        Pages of like length are read together, so few places of a grid stay
        empty, and no more at once than ``BLOCKS_AT_ONCE`` blocks but for one
        longer page.
        """
        chosen: list[list[Block]] = [[] for _ in pages]
        order = sorted((i for i, p in enumerate(pages) if p), key=lambda i: len(pages[i]))
        while order:
            group = order[-max(1, BLOCKS_AT_ONCE // len(pages[order[-1]])):]
            del order[-len(group):]
            scores = iter(self.scores(Pages([pages[i] for i in group])) > 0)
            for i in group:
                chosen[i] = [b for b in pages[i] if next(scores)]
        return chosen


@functools.cache
def trained_labeller(pages: int = TRAINING_PAGES, seed: int = 1) -> BlockLabeller:
    """A labeller trained on ``pages`` made pages, once a process."""
    maker = PageMaker(seed)
    made = []
    for _ in range(pages):
        page, main = maker.page()
        blocks = page_blocks(page)
        wanted = {" ".join(m.split()) for m in main}
        made.append((blocks, [b.text in wanted for b in blocks]))
    made.sort(key=lambda p: len(p[0]))
    steps = [made[i:i + PAGES_A_STEP] for i in range(0, len(made), PAGES_A_STEP)]
    steps = [(Pages([b for b, _ in s]), np.concatenate([m for _, m in s])) for s in steps]
    labeller = BlockLabeller(seed)
    rng = np.random.default_rng(seed)
    for round_ in range(ROUNDS):
        for i in rng.permutation(len(steps)):
            labeller.learn(*steps[i], RATE * 0.4 ** round_)
    labeller.moments = {}
    return labeller


def main_text(page: Column, labeller: BlockLabeller) -> Column:
    """The main text of each page: its blocks in order, a line each; empty if none."""
    # A model of fixed size, whatever the corpus holds.
    shared = SparkSession.active().sparkContext.broadcast(labeller)

    @F.pandas_udf("string")
    def text(pages: pd.Series) -> pd.Series:
        chosen = shared.value.main_blocks([page_blocks(p) for p in pages])
        return pd.Series(["\n".join([b.text for b in blocks]) for blocks in chosen], dtype=object)

    return text(page)


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Every page's main text and its length in code points.

    A null or empty page, and one without an article, has the empty text;
    repeated rows are each answered, and rows keep null ids.
    """
    pages = corpus_table(spark, base, "pages", "page_id", "url", "html")
    return (pages.select("page_id", "url", main_text(F.col("html"), trained_labeller())
                         .alias("text"))
            .withColumn("n_chars", F.length("text").cast("long")))
