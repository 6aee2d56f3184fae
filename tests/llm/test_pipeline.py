"""The whole pipeline over made-up documents."""

import random

import corpus_pipeline


def test_stages_drop_what_they_should(spark, scratch):
    rng = random.Random(2)
    words = ["".join(rng.choices("aeioumnrst", k=rng.randint(2, 9))) for _ in range(400)]

    def prose(n: int) -> str:
        return " ".join(rng.choices(words, k=n))

    # "vermox" is a made-up insult.
    texts = {i: prose(80) + (" vermox" if i % 4 == 0 else "") for i in range(200)}
    passage, base = prose(60), prose(300)
    texts |= {300: f"{prose(20)} {passage}", 301: base, 302: base, 303: base.replace(" ", "  "), 304: None, 305: ""}
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in texts.items()],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    rows = corpus_pipeline.run(spark, scratch).collect()
    kept = {r.doc_id for r in rows}
    assert all(r.round_trip for r in rows)
    assert kept & set(range(200)) == {i for i in range(200) if i % 4}
    assert 300 not in kept and 301 in kept and 303 not in kept
    assert len(kept & {302, 304, 305}) == 1  # emptied and empty documents are copies of each other


def test_tokenization_keeps_one_python_process_for_each_task(spark, capsys):
    docs = spark.createDataFrame([(1, "Some words"), (2, None), (3, " two  spaces ")], "doc_id long, text string")
    tokenized = corpus_pipeline.tokenize(spark, docs, "")
    tokenized.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert [(r.doc_id, len(r.ids) > 0, r.round_trip) for r in tokenized.collect()] == [(1, True, True), (2, False, True), (3, True, True)]
