"""Stages of the corpus pipeline on documents whose ids are missing or repeated."""

import random

import corpus_pipeline


def test_rows_with_missing_or_repeated_ids_are_judged_one_by_one(spark, scratch):
    r = random.Random(4)
    text = lambda n: " ".join(f"w{r.randrange(9000)}" for _ in range(n))
    clean, copied, passage, item = [text(80) for _ in range(4)], text(80), text(60), text(12)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")

    def after(stage, rows):
        path = f"{scratch}/{stage.__name__}"
        spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long").repartition(3).write.parquet(path)
        out = stage(spark, spark.read.parquet(path), scratch)
        assert out.columns == ["doc_id", "text", "n_chars"]
        return sorted(((row["doc_id"], row["text"]) for row in out.collect()), key=str)

    alone = [(None, clean[0]), (None, clean[1]), (7, clean[2]), (7, clean[3])]
    got = after(corpus_pipeline.keep_one_of_each_group, [*alone, (5, copied), (5, copied), (None, copied)])
    assert got == sorted([*alone, (5, copied)], key=str)

    first, second, third = (f"{text(70)} {passage}" for _ in range(3))
    got = after(corpus_pipeline.cut_repeated_passages, [*alone, (3, first), (7, second), (None, third)])
    assert got == sorted([*alone, (3, first), *((i, t.removesuffix(passage).strip()) for i, t in ((7, second), (None, third)))], key=str)

    got = after(corpus_pipeline.keep_uncontaminated, [*alone, (7, f"{text(9)} {item}"), (None, f"{item} {text(9)}")])
    assert got == sorted(alone, key=str)
