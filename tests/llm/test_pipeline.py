"""The stages one after the other on small documents."""

from pathlib import Path

from pyspark.sql import functions as F

import corpus_pipeline
from factorylens.session import checkpoint_dir, scratch_path
from tests.llm.conftest import ODD_TEXTS


def test_stages_keep_columns_and_clean_documents(spark, odd_docs):
    folder = scratch_path(spark, "corpus")
    # Columns with the names that stages would use inside must come back as they were.
    docs = odd_docs.withColumns({"row": F.lit(7), "times": F.lit(8), "copies": F.lit(9)})
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, 0)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        docs = out
        counts.append(docs.count())
        assert docs.filter("row = 7 and times = 8 and copies = 9").count() == counts[-1]
    texts = {t for _, t, _ in ODD_TEXTS if t}
    assert counts[0] == len(ODD_TEXTS) and counts[1] == 8 and counts[2] == 7
    assert {r.text for r in docs.collect()} <= texts | {None, ""}
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert pieces and all(p.length <= 2048 for p in pieces)


def test_no_documents(spark, odd_docs):
    folder = scratch_path(spark, "corpus")
    odd_docs.limit(0).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0


def test_mixing_stores_no_copy_of_the_texts(spark):
    folder = Path(checkpoint_dir(spark).removeprefix("file:"))
    held = lambda: sum(p.stat().st_size for p in folder.rglob("*.parquet"))
    text = F.concat_ws(" ", *[F.sha2(F.concat_ws("-", "id", F.lit(k)), 512) for k in range(64)])
    docs = spark.range(500).select(F.col("id").alias("doc_id"), text.alias("text"), (F.col("id") % 7).cast("string").alias("source"))
    before = held()
    assert corpus_pipeline.mix_sources(spark, docs, "").agg(F.sum(F.length("text"))).first()[0] > 3_000_000
    assert held() - before < 500_000
