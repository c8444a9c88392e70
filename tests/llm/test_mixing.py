"""Mixes of sources whose documents differ much in length."""

from txnflow.llm import mixing


def test_short_documents_take_what_long_ones_cannot(spark):
    sizes = [(i, "a", 100_000 if i < 7 else 100) for i in range(3007)]
    frame = spark.createDataFrame(sizes, "doc_id long, source_key string, size long")
    whole = sum(s for _, _, s in sizes)
    for times in (2.0, 1.9):
        targets = spark.createDataFrame([("a", whole, times * whole)], "source_key string, source_size long, target double")
        found = mixing.copies_to_take(frame, targets).collect()
        assert abs(sum(r["copies"] * r["size"] for r in found) - times * whole) <= 100
        assert max(r["copies"] for r in found) == 2
