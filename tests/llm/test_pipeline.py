"""All stages of the corpus pipeline over a small corpus, made up for the test."""

import random

import numpy as np
import sentencepiece

import corpus_pipeline
from vitrine.llm.pieces import model_path


def test_every_stage_has_its_effect(spark, tmp_path):
    rng = random.Random(3)
    good = ["river", "bridge", "people", "town", "water", "morning", "the", "and", "of", "was", "open", "to"]

    def prose(n=120):
        return " ".join(rng.choices(good, k=n)).capitalize() + "."

    texts = {i: prose() for i in range(300)}
    texts |= {i: " ".join(rng.choices(["$$$", "BUY", "click!!!", "###", "now"], k=120)) for i in range(300, 600)}
    benchmark = "nine quick tests of one long question that no text may hold by any chance"
    texts[0] = texts[1]
    texts[2] += " " + benchmark
    texts[3] += " Write to jo@site.org today."
    rows = [(i, t, "en", "web", len(t)) for i, t in texts.items()] + [(None, texts[5], "en", "web", 1), (6, prose(), "en", "web", 1)]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint").repartition(3).write.parquet(
        str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, int(i < 300), 0) for i in range(600)], "doc_id bigint, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, benchmark)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))

    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = sorted(r.doc_id for r in out)
    assert kept == [0, *range(3, 7), 6, *range(7, 300)]  # junk, a copy and the benchmark's passage are gone
    reader = sentencepiece.SentencePieceProcessor(model_file=str(model_path()))
    decoded = {r.doc_id: reader.decode(np.asarray(r.ids).tolist()) for r in out}
    assert decoded[3] == texts[3].replace("jo@site.org", "[email]")
    assert decoded[10] == texts[10]
