"""The corpus pipeline on a small made-up corpus: every stage's decision takes effect."""

from __future__ import annotations

import corpus_pipeline


def test_stages(spark, documents, tmp_path):
    """The insult and the credential are made up for the test."""
    words = [" ".join(f"w{k}x{j}" for j in range(60)) for k in range(60)]
    rows = [(k, w + (" grumblewort" if k % 5 == 0 else ""), f"s{k % 3}") for k, w in enumerate(words)]
    rows += [(100, words[1], "s1"), (101, words[2] + " token = Zq8811aaBBccDD", "s1"), (102, None, "s1")]
    documents(rows).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(k, 1, int(k % 5 == 0)) for k in range(60)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    root, docs, left = str(tmp_path), documents(rows), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = stage(spark, docs, root)
        assert docs.columns == columns
        left[name] = {r.doc_id: r for r in docs.collect()}
    clean = {k for k in range(60) if k % 5} | {100, 101, 102}
    assert set(left["toxicity"]) == clean
    assert set(left["near duplicates"]) == clean - {100, 101}
    assert left["secrets"].keys() == left["near duplicates"].keys()
    assert left["secrets"][102].text is None
    assert 0 < len(left["mixing"]) <= len(left["secrets"])
    final = corpus_pipeline.run(spark, root)
    assert {r.doc_id for r in final.collect()} == set(left["mixing"])


def test_odd_rows_pass_every_stage(spark, documents, tmp_path):
    """Nulls, repeated rows, columns named like those that operators add, and an empty table."""
    long = " ".join(f"w{j}" for j in range(300))
    rows = [(1, long), (1, long), (2, None), (3, ""), (None, None), (None, None), (None, "  "), (None, long + " x"), (4, "one word", None, None)]
    spark.createDataFrame([(1, 1, 0), (1, 0, 0), (None, 0, None)], "doc_id long, quality int, toxic int").write.parquet(
        str(tmp_path / "labels.parquet"))
    extra = ["grade", "kept", "mix", "doc", "key", "number", "found", "start", "id", "expected_severity", "root", "text_key"]
    for name, table in {"full": rows, "empty": []}.items():
        docs = documents(table).selectExpr("*", *[f"'{c}' as {c}" for c in extra])
        sizes = []
        for _, stage in corpus_pipeline.STAGES[:-1]:
            columns = docs.columns
            docs = stage(spark, docs, str(tmp_path)).checkpoint()
            assert docs.columns == columns
            assert all(r[c] == c for r in docs.collect() for c in extra)
            sizes.append(docs.count())
        packed = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).count()
        assert sizes[:3] == ([9, 7, 7] if name == "full" else [0, 0, 0]) and packed >= sizes[3]
