"""The stages from documents to packed sequences on a small table; all texts are made up."""

from __future__ import annotations

import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_their_columns(spark, tmp_path):
    rng = random.Random(9)
    words = ["".join(rng.choices("abdeilmnorstu", k=rng.randint(2, 8))) for _ in range(900)]
    texts = {i: " ".join(rng.choices(words, k=120)) for i in range(300)}
    for i in range(0, 300, 3):
        texts[i] = texts[i].replace(" ", " grobnak ", 3)
    texts[301] = texts[1]
    texts[302] = texts[2] + " ann@example.org"
    rows = [(i, t, "en", None, len(t)) for i, t in texts.items()] + [(400, None, None, "s", None)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, str(tmp_path))
        assert after.columns == docs.columns
        path = f"{tmp_path}/{name}"
        after.write.parquet(path)
        docs = spark.read.parquet(path)
        kept[name] = {r.doc_id: r for r in docs.collect()}
    clean = {i for i in texts if i % 3 or i > 300}
    assert len(clean ^ (set(kept["toxicity"]) - {400})) <= 6
    assert 1 not in kept["exact_dedup"] and 301 in kept["exact_dedup"]
    assert 302 in kept["near_dedup"] or 2 in kept["near_dedup"]
    masked = kept["personal_data"]
    assert not any("@" in (r.text or "") for r in masked.values())
    assert all(r.n_chars == (None if r.text is None else len(r.text)) for r in masked.values())
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").collect()} == set(masked)


def test_null_and_repeated_ids_decide_for_their_own_row_only(spark, tmp_path):
    rng = random.Random(4)
    words = ["".join(rng.choices("abdeilmnorstu", k=rng.randint(2, 8))) for _ in range(900)]
    texts = [" ".join(rng.choices(words, k=120)) for _ in range(304)]
    bad = [t.replace(" ", " grobnak ", 3) for t in texts]
    schema = "doc_id long, text string, lang string"
    known = [(i, texts[i] if i % 3 else bad[i], "en") for i in range(300)]
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)], "doc_id long, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    odd = [(None, bad[1], "odd"), (None, texts[300], "odd"), (900, bad[2], "odd"), (900, texts[301], "odd")]
    left = corpus_pipeline.drop_toxic(spark, spark.createDataFrame(known + odd, schema), str(tmp_path))
    assert {r.text for r in left.filter("lang = 'odd'").collect()} == {texts[300], texts[301]}

    a, b, c, d = texts[300:]
    rows = [(None, a, "x"), (None, a, "y"), (1, b, "x"), (1, b, "y"), (1, c, "x"), (2, c, "x"), (None, c, "x"), (1, d, "x")]
    docs = spark.createDataFrame(rows, schema)
    for stage, winner in ((corpus_pipeline.drop_exact_copies, 2), (corpus_pipeline.drop_near_copies, 1)):
        kept = [(r.doc_id, r.text) for r in stage(spark, docs, str(tmp_path)).collect()]
        assert len(kept) == 4 and set(kept) == {(None, a), (1, b), (winner, c), (1, d)}
