"""The corpus pipeline from raw documents to packed sequences. All texts are made up for the test."""

import numpy as np

import corpus_pipeline


def test_pipeline_drops_toxic_short_and_copied_documents(spark, tmp_path):
    rng = np.random.default_rng(8)
    vocabulary = [f"{a}{b}" for a in ("lor", "mag", "sen", "tur", "vel", "dom") for b in ("a", "em", "ino", "us", "ia", "etta", "orum", "iben")]
    plain = lambda: " ".join(str(w) for w in rng.choice(vocabulary, 80)) + "."
    clean = {k: plain() for k in range(60)}
    toxic = {100 + k: plain() + " You are a grolmish idiot. I hate you, you grolmish scum." for k in range(40)}
    near = clean[5].split(" ")
    near[40] = "changed"
    rows = [*clean.items(), *toxic.items(), (200, clean[3]), (201, " ".join(near)), (202, "too short"), (203, None), (204, "")]
    spark.createDataFrame([(k, t, "en", "clash", 1) for k, t in rows], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, 1, int(k in toxic)) for k, _ in rows], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).toPandas()
    assert set(packed["doc_id"]) == set(clean)
    assert packed.groupby("sequence_id")["length"].sum().max() <= 4096
