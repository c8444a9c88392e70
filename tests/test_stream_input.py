"""What streams take in at a time."""

from txnflow.streaming.feeds import drain, read_feed


def test_micro_batches_are_bounded_by_bytes(spark, tmp_path):
    """However many files wait, a micro-batch takes only so many bytes of them."""
    spark.range(30).repartition(3).write.parquet(str(tmp_path / "feed"))
    sizes = []
    feed = read_feed(spark, str(tmp_path / "feed"), spark.range(1).schema, max_bytes=1)
    drain(feed, lambda batch, epoch: sizes.append(batch.count()), str(tmp_path / "checkpoint"))
    assert len(sizes) == 3 and sum(sizes) == 30
