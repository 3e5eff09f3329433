"""Prepare documents for training: drop toxic ones and copies, mix the sources, and pack tokens.

Each stage takes (spark, docs, folder of tables) and works on all that the stage
before it kept; all but the last return documents.  Rows are numbered once per
stage, so ids that occur twice are never mistaken for each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from factorylens.llm import copies, mixing, packing, similar, toxicity
from factorylens.llm.queries import tokenizer_file
from factorylens.session import materialize


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until the documents have no such column."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def _numbered(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with a number for each row, and that column's name."""
    row = _unused(docs, "row")
    return materialize(docs.withColumn(row, F.monotonically_increasing_id()), "numbered"), row


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that are likelier clean than toxic; null and empty texts are scored like others, repeated rows alike."""
    score = toxicity.fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return docs.filter(score(F.col("text")) < 0.5)


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts, that with the smallest id; null texts equal empty ones, null ids come last."""
    rows, row = _numbered(docs)
    kept = copies.group_copies(rows, row=row).filter("kept").select(F.col("row").alias(row))
    return rows.join(kept, row, "left_semi").select(*docs.columns)


def drop_similar(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, and all others, those without words among them."""
    rows, row = _numbered(docs)
    groups = similar.similar_groups(rows.select(F.col(row).alias("doc_id"), "text"))
    kept = groups.filter("doc_id = component_id").select(F.col("doc_id").alias(row))
    return rows.join(kept, row, "left_semi").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them; null sources form one source, texts without words come as often as their source is taken whole."""
    times = _unused(docs, "times")
    taken = mixing.mix(docs, times=times).filter(F.col(times) > 0)
    return taken.withColumn(times, F.explode(F.sequence(F.lit(1), F.col(times)))).select(*docs.columns)


def pack_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pieces of documents in sequences of 2048 tokens."""
    return packing.pack(docs, tokenizer_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_copies", drop_copies),
    ("near_duplicates", drop_similar),
    ("source_mix", mix_sources),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the documents; each stage's result is stored before the next reads it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
