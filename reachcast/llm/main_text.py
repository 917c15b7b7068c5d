"""Main text of web pages by gradient-boosted trees over the document tree.

Every block element gets the odds that its subtree holds main text, from the
densities of its subtree, the words in its attributes, its depth and its
siblings. Decoding then chooses blocks by the sum of these odds under one rule: a
block that is dropped takes all blocks inside it along. So a kept paragraph never
stands in a dropped sidebar.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachcast.llm.dom import Page, node_features
from reachcast.llm.training_pages import training_page
from reachcast.session import checkpoint_root

TRAINING_PAGES = 600
TREES = 30
DEPTH = 5
PAGES_AT_ONCE = 100


@dataclass
class BlockModel:
    """Trees as arrays, one row per tree: a node's feature, threshold, children and value."""
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray

    def odds(self, features: np.ndarray) -> np.ndarray:
        """Log odds of main text for each row."""
        total = np.zeros(len(features))
        rows = np.arange(len(features))
        for feature, threshold, children, value in zip(self.feature, self.threshold, self.children, self.value):
            node = np.zeros(len(features), np.int64)
            for _ in range(DEPTH):
                node = children[node, (features[rows, feature[node]] > threshold[node]).astype(np.int64)]
            total += value[node]
        return 2 * total


def train(spark: SparkSession, pages: int = TRAINING_PAGES) -> BlockModel:
    """Train on `pages` made-up pages."""
    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for seed in batch["id"]:
                page = Page(training_page(int(seed)))
                holds = [float(x) for x in page.marked]
                for i in range(len(holds) - 1, 0, -1):
                    holds[page.parent[i]] = max(holds[page.parent[i]], holds[i])
                yield pd.DataFrame({"x": [list(map(float, row)) for row in node_features(page)], "label": holds})

    rows = spark.range(0, pages, 1, 4).mapInPandas(blocks, "x array<double>, label double")
    learner = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, stepSize=0.3, seed=1, featuresCol="features")
    blocks_seen = rows.select(array_to_vector("x").alias("features"), "label").cache()
    fitted = learner.fit(blocks_seen)
    blocks_seen.unpersist()
    path = f"{checkpoint_root(spark)}/block-model-{uuid.uuid4().hex}"
    fitted.save(path)
    nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").toPandas()
    size = int(nodes["id"].max()) + 1
    shape = (TREES, size)
    feature, threshold, value = np.zeros(shape, np.int64), np.zeros(shape), np.zeros(shape)
    children = np.tile(np.arange(size)[:, None], (TREES, 1, 2))  # a leaf leads to itself
    for node in nodes.itertuples():
        at = node.treeID, node.id
        value[at] = node.prediction * fitted.treeWeights[node.treeID]
        if node.leftChild >= 0:
            feature[at], threshold[at] = node.split["featureIndex"], node.split["leftCategoriesOrThreshold"][0]
            children[at] = node.leftChild, node.rightChild
    return BlockModel(feature, threshold, children, value)


def decode(parent: list[int], odds: np.ndarray) -> list[bool]:
    """The choice of blocks with the largest sum of odds in which no kept block lies in a dropped one."""
    gain = odds.tolist()
    for i in range(len(parent) - 1, 0, -1):
        if gain[i] > 0:
            gain[parent[i]] += gain[i]
    kept = [True]
    for i in range(1, len(parent)):
        kept.append(kept[parent[i]] and gain[i] > 0)
    return kept


def main_texts(pages: list[str | None], model: BlockModel) -> list[str]:
    """The text of each page's kept blocks, one line per block."""
    parsed = [Page(html or "") for html in pages]
    features = [node_features(page) for page in parsed]
    # The trees run once over the blocks of all pages.
    odds = np.split(model.odds(np.array([row for rows in features for row in rows])), np.cumsum([len(rows) for rows in features]))
    texts = []
    for page, own in zip(parsed, odds):
        kept = decode(page.parent, own)
        texts.append("\n".join(text for block, text in page.texts if kept[block]))
    return texts


def extract_main_text(df: DataFrame, model: BlockModel) -> DataFrame:
    """`df` with `text`, the main text of its column `html`, and `n_chars`.

    White space within a block becomes one space. A page that is null, empty or
    without main text has an empty text. Other columns are kept; input columns
    with the new names are replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def extracted(pages: pa.Array) -> pa.Array:
        found = []
        for start in range(0, len(pages), PAGES_AT_ONCE):
            found += main_texts(pages[start:start + PAGES_AT_ONCE].to_pylist(), shared.value)
        return pa.array(found, pa.string())

    return df.withColumn("text", extracted("html")).withColumn("n_chars", F.length("text").cast("bigint"))
