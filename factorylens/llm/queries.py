"""Runnable corpus queries: each takes (spark, folder of tables) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorylens.llm import (
    copies, middle, mixing, neighbours, packing, repeats, secrets, shards, similar, simhash, tokenfile, toxicity, turntree,
)
from factorylens.session import scratch_path


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens: one row for each piece of a document."""
    return packing.pack(_documents(spark, data_dir), tokenizer_file()).drop("ids")


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token ids of all documents in doc_id order and read them back: place, length and checksum of each."""
    path = scratch_path(spark, "token-files")
    tokenfile.write_token_files(_documents(spark, data_dir), path, tokenizer_file())
    return tokenfile.read_token_files(spark, path).drop("ids")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document of each group of equal texts stays."""
    return copies.group_copies(_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix takes that weighs the sources 1, 2, 3 in turn."""
    mixed = mixing.mix(_documents(spark, data_dir))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deal all documents into 40 shards of near-equal bytes, equal texts together."""
    dealt = shards.shard_by_bytes(_documents(spark, data_dir))
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    return neighbours.nearest(spark.read.parquet(f"{data_dir}/embeddings.parquet"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the documents hold secrets, and how many of them look live."""
    found = secrets.scan(_documents(spark, data_dir))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans",
                        "n_owned", "n_shared")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their five-word shingles."""
    return similar.similar_groups(_documents(spark, data_dir))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic."""
    return toxicity.score(_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 100 bytes that stand earlier in the corpus."""
    return repeats.remove_repeats(_documents(spark, data_dir)).drop("kept")


def fill_in_middle_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rearrange all documents for fill-in-the-middle training, and rebuild them: lengths, form and digests."""
    back = middle.restore(middle.fill_in_middle(_documents(spark, data_dir)))
    return back.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256",
                       F.sha2("restored", 256).alias("restored_sha256"))


def similar_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints lie within three bits of each other."""
    return simhash.fingerprint_groups(_documents(spark, data_dir))


def conversation_tree(conversations: DataFrame, cells: int = turntree.BLOCK_CELLS) -> DataFrame:
    """The tree of all beginnings of conversations, and which conversations end at each node."""
    ends = turntree.end_digests(conversations)
    nobody = F.sha2(F.lit("").cast("binary"), 256)
    return turntree.turn_tree(conversations, cells).join(ends, "path", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", nobody).alias("ends_sha256"))
