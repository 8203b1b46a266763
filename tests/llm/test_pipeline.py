"""All stages of the corpus pipeline over small tables made up for the test."""

import base64
import tempfile

import corpus_pipeline
from tests.llm.builders import ODD, docs, prose


def test_pipeline_drops_toxic_texts_and_copies(spark, scratch_dir, monkeypatch):
    work = tempfile.mkdtemp(prefix="corpus-", dir=scratch_dir)
    # Every byte is a token, so ids read as text.
    with open(f"{work}/byte_bpe_multi_50k.tiktoken", "w") as f:
        f.writelines(f"{base64.b64encode(bytes([b])).decode()} {b}\n" for b in range(256))
    monkeypatch.setenv("TOKENIZER_DIR", work)

    clean = {i: prose(i, 40) for i in range(60)}
    toxic = {100 + i: f"{prose(100 + i, 12)} You blorkel there." for i in range(30)}
    copies = {200: clean[3].replace(" ", "  "), 201: clean[4] + " more", 202: clean[5]}
    texts = clean | toxic | copies | dict(enumerate(ODD, 300)) | {None: prose(999, 40)}
    docs(spark, texts).selectExpr("*", "1 AS _text", "2 AS score").write.parquet(f"{work}/documents.parquet")
    labels = [(i, int(i in toxic)) for i in [*clean, *toxic]]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{work}/labels.parquet")

    rows = corpus_pipeline.run(spark, work).collect()
    found = {r["doc_id"] for r in rows}
    assert not found & (toxic.keys() | copies.keys())
    # The mix leaves out part of the sources it weighs least, but repeats no text more than twice.
    assert len(found & clean.keys()) > 40 and all(sum(r["doc_id"] == i for r in rows) <= 2 for i in found)
    for r in rows:
        assert set(bytes(r["ids"]).decode().split()) <= set((texts[r["doc_id"]] or "").split())


def test_pipeline_of_empty_tables(spark, scratch_dir, monkeypatch):
    work = tempfile.mkdtemp(prefix="corpus-", dir=scratch_dir)
    with open(f"{work}/byte_bpe_multi_50k.tiktoken", "w") as f:
        f.writelines(f"{base64.b64encode(bytes([b])).decode()} {b}\n" for b in range(256))
    monkeypatch.setenv("TOKENIZER_DIR", work)
    docs(spark, []).write.parquet(f"{work}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int").write.parquet(f"{work}/labels.parquet")
    assert corpus_pipeline.run(spark, work).count() == 0
