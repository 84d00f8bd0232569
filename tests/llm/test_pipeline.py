"""The corpus pipeline from documents to token files."""

import corpus_pipeline
from tests.llm.test_toxicity import corpus


def test_each_stage_takes_what_the_last_one_kept(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, sf0001), "stage")
        assert docs.columns == columns, name
        now = docs.count()
        assert 0 < now and (name == "source mixing" or now <= before), name
        before = now
    files = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001).collect()
    assert len(files) == before
    end = 0
    for r in sorted(files, key=lambda r: r["start"]):
        assert r["start"] == end
        end += r["n_tokens"]


def test_planted_documents_go_and_clean_ones_stay(spark, tmp_path):
    rows = corpus(900)  # every sixth text is toxic
    passage = " ".join(f"question{i}" for i in range(15))
    copies, leaks = range(2000, 2005), range(3000, 3003)
    docs = [(i, text, "en", "web", len(text)) for i, text, _ in rows]
    docs += [(i, rows[1][1], "en", "web", 0) for i in copies] + [(i, f"{rows[i - 2998][1]} {passage}", "en", "web", 0) for i in leaks]
    tables = {
        "documents": spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": spark.createDataFrame([(i, 1, toxic) for i, _, toxic in rows], "doc_id long, quality int, toxic int"),
        "benchmark": spark.createDataFrame([("q1", f"First, {passage}?")], "item_id string, text string"),
    }
    for name, table in tables.items():
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    kept, left = spark.read.parquet(str(tmp_path / "documents.parquet")), []
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = corpus_pipeline.written(stage(spark, kept, str(tmp_path)), "planted")
        left.append({r["doc_id"] for r in kept.select("doc_id").collect()})
    toxic, clean = ({i for i, _, t in rows if t == wanted} for wanted in (1, 0))
    assert len(left[0] & toxic) <= 0.05 * len(toxic) and len(left[0] & clean) >= 0.99 * len(clean)
    assert not left[1] & {*copies} and left[1] == left[0] - {*copies}
    assert left[2] == left[1] - {*leaks} and {*leaks} <= left[1]
