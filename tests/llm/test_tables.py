"""Bounded samples."""

from wattline.llm.tables import bounded_sample


def test_samples_are_bounded_and_do_not_depend_on_partitions(spark):
    df = spark.range(50_000).withColumnRenamed("id", "doc_id")
    few, many = ({r.doc_id for r in bounded_sample(df.repartition(n), "doc_id", 500).collect()}
                 for n in (2, 40))
    assert few == many and len(few) == 500
    assert 22_000 < sum(few) / 500 < 28_000
    assert bounded_sample(df.where("doc_id < 30"), "doc_id", 500).count() == 30
    assert bounded_sample(df.where("doc_id < 0"), "doc_id", 500).count() == 0
