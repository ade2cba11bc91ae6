"""The corpus pipeline on a small made-up table: what each stage keeps."""

from __future__ import annotations

import random

import corpus_pipeline
from cohortlens.llm import quality


def test_pipeline_keeps_what_each_stage_should(spark, tmp_path):
    """Invented prose; shouting is labelled bad, and copies of both kinds must go."""
    rng = random.Random(9)
    words = ["".join(rng.choices("aeinrst", k=rng.randint(2, 8))) for _ in range(40)]
    texts = [" ".join(rng.choices(words, k=80)) for _ in range(400)]
    bad = {i for i in range(400) if i % 4 == 0}
    texts = [t.upper().replace(" ", "!! ") if i in bad else t for i, t in enumerate(texts)]
    near = texts[1].split()
    near[40] = "changed"
    texts += [texts[1].replace(" ", "\n"), " ".join(near), texts[2]]
    rows = [(i, t, "en", f"s{i % 2}", len(t), 0.5) for i, t in enumerate(texts)]
    # A column named like the score must come through unchanged.
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint, quality_score double")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels = spark.createDataFrame([(i, int(i not in bad)) for i in range(400)], "doc_id bigint, quality int")
    labels.write.parquet(f"{tmp_path}/labels.parquet")

    kept, current = {}, docs
    for name, stage in corpus_pipeline.STAGES:
        current = stage(spark, current, str(tmp_path)).cache()
        kept[name] = [r["doc_id"] for r in current.collect()]
        if name != "tokens":
            assert current.columns == docs.columns
            assert {r["quality_score"] for r in current.collect()} == {0.5}
    good = set(kept["quality classifier"])
    assert len(good ^ (set(range(403)) - bad)) <= 5
    assert len(kept["exact copies"]) == len(good) - 2
    assert set(kept["near copies"]) == set(kept["exact copies"]) - {401}
    assert set(kept["source mix"]) <= set(kept["near copies"])
    assert sorted(kept["tokens"]) == sorted(kept["source mix"])
    assert all(r["n_tokens"] == len(r["tokens"]) >= 80 for r in current.collect())

    result = corpus_pipeline.run(spark, str(tmp_path))
    assert sorted(r["doc_id"] for r in result.collect()) == sorted(kept["tokens"])
    assert "text" not in result.columns and quality.ACCEPT == 0.7
