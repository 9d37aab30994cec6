"""The whole pipeline over a small folder of tables.  All texts are made up, the credential too."""

import random

import corpus_pipeline


def test_pipeline_packs_what_every_stage_keeps(spark, workdir):
    rng = random.Random(6)
    text = lambda n: " ".join("".join(rng.choices("ka to mi ru se no".split(), k=3)) for _ in range(n)) + "."
    texts = [text(40) for _ in range(60)]
    texts += [texts[0]] * 20 + ["Это совсем другой язык, его никто не знает", None, "", text(30) + " password = hunter2hunter2"]
    rows = [(k, t, "aa" if k < 60 else None, f"s{k % 3}", len(t or "")) for k, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int")
    docs.write.parquet(f"{workdir}/documents.parquet")

    kept, seen = docs, {}
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, workdir)
        assert kept.columns == docs.columns
        seen[name] = {r.doc_id: r.text for r in kept.collect()}
    assert set(seen["language identification"]) == set(range(80)) | {83}
    assert len(seen["near-duplicate removal"]) == 61
    assert "hunter2" not in seen["secret redaction"][83]

    packed = corpus_pipeline.run(spark, workdir)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} <= set(seen["secret redaction"])
    assert packed.count() > 20
