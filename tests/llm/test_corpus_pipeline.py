import random

import corpus_pipeline

# Made-up words; the texts below are invented for the test.
WORDS = [f"{word}{i}" for word in ("amber", "brook", "cedar", "delta", "ember") for i in range(90)]


def prose(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def test_pipeline_stages_decide_by_row(spark, tmp_path):
    rng = random.Random(5)
    a, b, c, leak = (prose(rng, 60) for _ in range(4))
    near = lambda text: text + "\n"  # another text with the same words
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    frame = lambda rows: spark.createDataFrame([(t, i) for i, t in rows], "text string, doc_id long")
    run = lambda stage, rows: sorted(((r.doc_id, r.text) for r in stage(spark, frame(rows), str(tmp_path)).collect()), key=str)
    rows = [(5, a), (5, b), (9, b), (9, b), (None, c), (None, c), (None, a)]
    assert run(corpus_pipeline.drop_exact_copies, rows) == sorted([(5, a), (9, b), (None, c)], key=str)
    rows = [(2, near(a)), (5, a), (5, b), (None, c), (None, near(c))]
    left = run(corpus_pipeline.drop_near_copies, rows)
    assert [(i, t.strip()) for i, t in left] == sorted([(2, a), (5, b), (None, c)], key=str)
    rows = [(5, a), (5, "x " + leak), (None, leak), (None, c)]
    assert run(corpus_pipeline.drop_benchmark_leaks, rows) == sorted([(5, a), (None, c)], key=str)
