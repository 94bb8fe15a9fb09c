import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_further_columns_and_the_run_returns_each_document(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{base}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    docs = spark.read.parquet(f"{base}/documents.parquet").withColumns({c: F.lit(c) for c in ("mix", "match", "row", "size")})
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.columns == docs.columns
    assert 0 < kept.count() and kept.select("mix", "match", "row", "size").distinct().collect() == [("mix", "match", "row", "size")]
    written = corpus_pipeline.run(spark, str(tmp_path)).collect()
    known = {r["doc_id"] for r in docs.select("doc_id").collect()}
    assert written and {r["doc_id"] for r in written} <= known
    ordered = sorted(written, key=lambda r: r["start"])
    assert all(a["start"] + a["n_tokens"] == b["start"] for a, b in zip(ordered, ordered[1:]))
