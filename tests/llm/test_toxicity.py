"""Restored words, and accuracy on held-out documents.  All insults and disguises here are made up for the test."""

import random
import time
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from factorylens.llm.toxicity import evidence, letter_model, restored, score
from tests.llm.conftest import ODD_TEXTS


@pytest.fixture(scope="module")
def made(spark):
    rng = random.Random(8)
    plain = "the house stands near a river and people walk there often with their dogs while rain falls on green hills idle riot pilot".split()
    bad = ["zorgface", "blunthead", "mudlicker"]
    disguise = [lambda w: w, lambda w: w.replace("o", "0").replace("e", "3"), lambda w: " ".join(w), lambda w: w.replace("u", "uuuu"), str.upper]
    docs, labels = [], []
    for i in range(1500):
        words = rng.choices(plain, k=rng.randint(3, 60))
        toxic = i % 5 == 0
        if toxic:
            words.insert(rng.randrange(len(words)), rng.choice(disguise)(rng.choice(bad)))
        docs.append((i, " ".join(words), 0.5))
        labels.append((i, int(toxic)))
    docs += [(i and 5000 + i, t, 0.1) for i, t, _ in ODD_TEXTS]
    return (spark.createDataFrame(docs, "doc_id long, text string, score double"),
            spark.createDataFrame(labels + [(3, None), (None, 1), (5, 1)], "doc_id long, toxic int"))


def test_disguises_are_read(spark, made):
    model = letter_model(made[0])
    for word, plain in [("h0us3", "house"), ("riiiver", "river"), ("p.e.o.p.l.e", "people"), ("gr33n", "green")]:
        assert restored(word, model) == plain
    found = evidence(pa.array(["m u d here", "MUD!!", None, "", "mu"]), model, {"mud ": 2.0})
    assert found.tolist() == [2.0, 2.0, 0, 0, 0]


def test_hidden_letters_are_told_by_the_whole_word(spark):
    words = "clown cider cinema loser iodine moron merit melon person scum scissors worthless thimbles bottles dimples saddles pit pot"
    model = letter_model(spark.createDataFrame([(words,)] * 3, "text string"))
    for word, plain in [("c1own", "clown"), ("1oser", "loser"), ("m*ron", "moron"), ("sc*m", "scum"), ("worthlessss", "worthless")]:
        assert restored(word, model) == plain
    # Either reading may be the telling one, and a word counts once.
    assert [evidence(pa.array(["a p*t"]), model, w).tolist() for w in ({"pit ": 2.0}, {"pot ": 2.0}, {"pit ": 1.0, "pot ": 2.0})] == [[2.0]] * 3


def test_long_disguised_words_take_time_in_proportion(made):
    model = letter_model(made[0])

    def seconds(times):
        began = time.process_time()
        assert len(restored("h0us3r1v3r" * times, model)) == 10 * times
        return time.process_time() - began

    seconds(100)
    assert seconds(16_000) < 10 * seconds(4_000)


def test_held_out_documents(made):
    docs, labels = made
    rows = score(docs, labels).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in rows)
    test = [r for r in rows if r.held_out and r.doc_id < 1500]
    assert sum(r.predicted == (r.doc_id % 5 == 0) for r in test) > 0.95 * len(test)


def test_copies_of_one_toxic_text_hide_no_other(spark, made):
    docs, labels = made
    copies = spark.range(10_000, 12_500).select(F.col("id").alias("doc_id"), F.lit("you smell of old cheese").alias("text"), F.lit(0.5).alias("score"))
    more = labels.unionByName(copies.select("doc_id", F.lit(1).alias("toxic")))
    rows = score(docs.unionByName(copies), more).filter("held_out and doc_id < 1500").collect()
    toxic = [r for r in rows if r.doc_id % 5 == 0]
    assert sum(r.predicted for r in toxic) > 0.95 * len(toxic)
    assert sum(r.predicted for r in rows) <= len(toxic) + 2


def test_without_labels_or_documents(made):
    docs, labels = made
    assert score(docs.limit(20), labels.limit(0)).select("score").distinct().count() == 1
    assert score(docs.limit(0), labels).count() == 0
    assert score(docs.limit(50), labels.withColumn("toxic", F.lit(1))).count() == 50
