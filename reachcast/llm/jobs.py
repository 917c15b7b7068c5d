"""Runnable corpus jobs, each a function of (spark, folder) over the folder's tables."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachcast.llm import language, line_dedup, main_text, mixing, neighbours, order_minhash
from reachcast.llm import packing, phrases, quality, sharding, simhash, token_counts, token_files
from reachcast.llm.text import text_column
from reachcast.llm.token_cache import read_tokenizer
from reachcast.session import checkpoint_root

END_ID = 2
TOKEN_LIMIT = 2048
SHARDS = 24


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _tokenizer(name: str) -> str:
    return read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, folder, "pages").select("page_id", "url", "html")
    return main_text.extract_main_text(pages, main_text.train(spark)).drop("html")


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of near copies it belongs to."""
    coded = simhash.with_fingerprints(_table(spark, folder, "documents").select("doc_id", "text"))
    return simhash.near_duplicate_groups(coded.drop("text")).select("doc_id", "fingerprint", "component_id")


def order_minhash_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Order MinHash fingerprints of every document and of an edited copy of it.

    The edited copy swaps the second half of the text for the beginning of the
    next document, in descending order of doc_id, to show how likeness falls.
    """
    documents = _table(spark, folder, "documents")
    texts = documents.select("doc_id", text_column(documents).alias("text"))
    signed = order_minhash.add_fingerprint(texts, "text", "signature")
    paired = neighbours.with_next(signed, "doc_id", ["text", "signature"])
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), size - half), F.substring("next_text", F.lit(1), half))
    paired = (paired.withColumn("n_chars", size.cast("bigint")).withColumn("edited", edited).drop("text", "next_text")
              .withColumn("edited_sha256", F.sha2("edited", 256)))
    both = order_minhash.add_fingerprint(paired, "edited", "edited_signature")
    return both.select(
        "doc_id", "n_chars", "edited_sha256", order_minhash.as_text(F.col("signature")).alias("fingerprint"),
        order_minhash.as_text(F.col("edited_signature")).alias("edited_fingerprint"),
        order_minhash.likeness(F.col("signature"), F.col("edited_signature")).alias("near_edited"),
        order_minhash.likeness(F.col("signature"), F.col("next_signature")).alias("near_next"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from four fifths of the labelled ones."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    documents = _table(spark, folder, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    model = language.learn(documents.filter("not held_out"))
    return language.predict(documents.drop("lang"), model).drop("text")


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to Parquet and report what the files hold."""
    path = f"{checkpoint_root(spark)}/tokens-{uuid.uuid4().hex}"
    token_files.write_tokens(_table(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"), END_ID, path)
    files = spark.read.parquet(path)
    digests = files.select("doc_id", "place", "n_tokens", token_files.ids_crc32("ids").alias("ids_crc32"))
    return (digests.join(token_files.read_starts(spark, path), "place")
            .select("doc_id", "start", "n_tokens", "ids_crc32"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds the context length."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    counted = token_counts.count_tokens(documents, _tokenizer("word_bpe_49k.json")).drop("text")
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that an earlier one has."""
    return line_dedup.remove_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of at most 1024 tokens."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return packing.pack(packing.token_pieces(documents, _tokenizer("byte_bpe_50k.json"), END_ID))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts of every document and whether it is kept."""
    documents = _table(spark, folder, "documents").select("doc_id", "text")
    return quality.judge(documents, quality.learn(documents, _table(spark, folder, "labels"))).drop("text")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of the sources by weight takes."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents").select("doc_id", "text", "source"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 24 shards of equally many rows, near in source, language and length."""
    documents = _table(spark, folder, "documents").select("doc_id", "source", "lang", "n_chars", "text")
    placed = sharding.shard_by_curve(documents, ["source", "lang", "n_chars"], SHARDS, [F.xxhash64("text"), "doc_id"])
    return placed.select(
        "doc_id", (F.octet_length(text_column(placed)) + 8).cast("bigint").alias("size"), F.crc32(text_column(placed)).alias("text_crc32"),
        F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Each language's 2000 strongest phrases of two or three words."""
    return phrases.collocations(_table(spark, folder, "documents").select("lang", "text"))
