"""The preparation of a corpus from raw documents to token ids."""

import os

import corpus_pipeline
from wattline.llm import pieces, secrets
from wattline.llm.jobs import piece_model_file


def test_stages_take_effect(spark, sf0001):
    docs = first = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    counts = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001)
        assert docs.columns == first.columns
        counts.append(docs.count())
    assert first.count() > counts[0] > counts[1] == counts[2] == counts[3] > 0
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert not any(secrets.secret_spans(t or "") for t in texts.values())
    encoded = corpus_pipeline.run(spark, sf0001)
    decoded = pieces.decode(encoded, piece_model_file()).collect()
    assert {r.doc_id: r.text for r in decoded} == {i: t or "" for i, t in texts.items()}


def test_token_rows_keep_the_order_of_the_mixed_stream(spark, scratch):
    """The last of several files is the largest, so a scan reads it first."""
    rows = [(i, "word " * (1 + i // 300 * 400)) for i in range(1200)]
    path = os.path.join(scratch, "mixed")
    (spark.createDataFrame(rows, "doc_id long, text string")
     .repartitionByRange(4, "doc_id").sortWithinPartitions("doc_id")
     .write.option("maxRecordsPerFile", 200).parquet(path))
    out = corpus_pipeline.encode_texts(spark, spark.read.parquet(path), "")
    assert [r.doc_id for r in out.orderBy("position").collect()] == list(range(1200))
