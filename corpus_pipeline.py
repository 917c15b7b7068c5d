"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, folder): `docs` is what the stage before
it kept, `folder` holds the corpus's other tables. Null and empty texts have no words,
so the quality rules drop them. Repeated rows are judged one by one until the near
copies go, which leaves one of them. Columns of any other name pass through all stages,
and no documents give no sequences.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachcast.llm import line_dedup, mixing, packing, quality, simhash
from reachcast.llm.jobs import END_ID
from reachcast.llm.text import free_name
from reachcast.llm.token_cache import read_tokenizer
from reachcast.session import checkpoint_root


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    model = quality.learn(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.judge(docs, model).filter("kept").select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has; a document of nothing else goes."""
    cut = line_dedup.remove_repeated_lines(docs)
    left = cut.filter("n_removed = 0 or text <> ''")
    return left.withColumn("n_chars", F.length("text").cast("bigint")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    code = free_name(docs, "code")
    groups = simhash.near_duplicate_groups(simhash.with_fingerprints(docs, name=code), name=code)
    return groups.filter("is_first").select(docs.columns)


def mix_by_weight(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop or repeat documents so that the sources reach their target weights."""
    return mixing.emit_copies(mixing.mix_sources(docs)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place the token ids of all documents in training sequences."""
    tokenizer = read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return packing.pack(packing.token_pieces(docs, tokenizer, END_ID))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_repeated_passages),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("mixing sources to target weights", mix_by_weight),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result is written before the next stage reads it."""
    root = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{root}/{number}")
        docs = spark.read.parquet(f"{root}/{number}")
    return docs
