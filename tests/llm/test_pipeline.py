"""The corpus pipeline on a small made-up corpus."""

import random

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_clean_documents_and_their_columns(spark, scratch):
    rng = random.Random(8)
    vocabulary = [a + b for a in ("ka", "lo", "mi", "ru", "te") for b in ("n", "s", "r", "la", "po", "du")]
    texts = [" ".join(rng.choice(vocabulary) for _ in range(60)) for _ in range(200)]
    toxic = [i % 5 == 0 for i in range(200)]
    texts = [f"{t} grumblefoot" if bad else t for t, bad in zip(texts, toxic)]  # a made-up insult
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in enumerate(texts)]
    rows += [(300, texts[1] + " ", "en", "s1", 1), (301, texts[2] + " more", "en", None, 1)]  # an exact and a near copy
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, 1, int(bad)) for i, bad in enumerate(toxic)], "doc_id long, quality int, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    left = []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES[:3]):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{i}")
        docs = spark.read.parquet(f"{scratch}/{i}")
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        left.append({r["doc_id"] for r in docs.select("doc_id").collect()})
    clean = {i for i, bad in enumerate(toxic) if not bad}
    # The longer of two exact copies stays, and the smaller id of two near ones.
    assert left == [clean | {300, 301}, clean - {1} | {300, 301}, clean - {1} | {300}]
    coded = corpus_pipeline.run(spark, scratch)
    assert coded.filter(F.col("n_pieces") == 0).count() == 0 < coded.count()
