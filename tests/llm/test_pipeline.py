import random

import corpus_pipeline


def test_every_stage_takes_effect(spark, tmp_path):
    """Made-up documents: good ones, copies, a secret, junk, rude ones and one without a text."""
    rng = random.Random(3)
    words = [f"word{i}" for i in range(30_000)]
    texts = [" ".join(rng.choices(words, k=120)) for _ in range(60)]
    texts += [texts[0], texts[1] + " end", texts[2].upper(), "short", None]
    texts += [" ".join(rng.choices(words, k=100) + ["rude"] * 3) for _ in range(30)]
    texts[5] += ' token = "0123456789abcdef0123"'
    documents = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in enumerate(texts)],
                                      "doc_id bigint, text string, lang string, source string, n_chars bigint")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, 1, int(i >= 65)) for i in [*range(40), *range(65, 90)]]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = documents
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == documents.columns
        kept[name] = {r.doc_id: r.text for r in docs.collect()}
    assert set(kept["quality_rules"]) == set(range(95)) - {62, 63, 64}
    assert set(kept["quality_classifier"]) == set(range(62))
    assert set(kept["near_duplicates"]) == set(range(60)) == set(kept["secret_scans"])
    assert kept["secret_scans"][5].endswith('[secret]"')
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {p.doc_id for p in pieces} == set(range(60))
    assert all(len(p.tokens) == p.length for p in pieces)


def test_an_empty_table_and_repeated_rows(spark, tmp_path):
    schema = "doc_id bigint, text string, lang string, source string, n_chars bigint"
    text = " ".join(f"word{i}" for i in range(80))
    labels = spark.createDataFrame([(1, 1, 0), (9, 0, 1)], "doc_id bigint, quality int, toxic int")
    for name, rows, expected in (("none", [], set()), ("same", [(1, text, "en", "s", 1)] * 3 + [(None, None, None, None, None)], {1})):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}/documents.parquet")
        labels.write.parquet(f"{tmp_path}/{name}/labels.parquet")
        assert {p.doc_id for p in corpus_pipeline.run(spark, f"{tmp_path}/{name}").collect()} == expected
