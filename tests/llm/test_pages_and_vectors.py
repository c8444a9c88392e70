"""Main text of pages, nearest vectors and the whole pipeline, on small made-up rows."""

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from txnflow.llm import main_text, neighbours
from txnflow.llm.labelled_pages import pages
from txnflow.llm.page_blocks import blocks


def test_labels_of_unseen_layouts():
    field, right, total = main_text.usual_field(), 0, 0
    for page in pages(100, seed=77):
        found = blocks(page)
        right += sum((b.label == "main") == bool(label) for b, label in zip(found, field.labels(found), strict=True))
        total += len(found)
    assert right / total > 0.98


def test_main_text(spark):
    page = (
        '<html><head><title>T</title><script>var a="</p>"</script></head><body><nav><a href="/">Home</a></nav><!-- <p>no</p> -->'
        "<article><h1>A &amp; B</h1><p>First  line<br>goes\non.<p>Second <b>part</b>.</article><form><p>Your name</p></form>"
        '<section class="comments"><p>I liked this very much.</p></section><footer>&copy; X</footer>'
    )
    rows = [(1, "u", page), (2, "u", None), (3, "u", ""), (4, None, "<script>only code"), (1, "u", page)]
    found = main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    text = "A & B\n\nFirst line goes on.\n\nSecond part."
    assert [(r["page_id"], r["text"], r["n_chars"]) for r in found] == [(1, text, len(text)), (2, "", 0), (3, "", 0), (4, "", 0), (1, text, len(text))]


def test_pages_without_some_end_tags():
    texts = lambda page: [(b.text, b.tags) for b in blocks(page)]
    assert texts("<head><title>T</title><meta charset=utf-8><body><article><p>Text") == [("Text", ("body", "article", "p"))]
    assert texts("<html><head><title>T</title><p>Text") == [("Text", ("html", "p"))]
    assert texts('<p>One <svg viewBox="0 0 1 1"/> two<svg><text>no</text></svg><p>Three') == [("One two", ("p",)), ("Three", ("p",))]


def test_quotes_in_attributes_are_no_text():
    page = """<p class="a"">One</p><p title=Bob's>two</p><p title='x > "y"' data-x = "a>b">three</p><a href="/a"b">four</a><p x="1" y="2" z='"""
    assert [b.text for b in blocks(page)] == ["One", "two", "three", "four"]
    assert blocks("<p " + 'a="b" ' * 3_000) == []


def test_large_and_repeated_vectors(spark):
    rows = [(0, [1e200, 1e200], "x"), (1, [3e200, 1e200], "x"), (2, [1e-200, 1e-200], "y"), (2, [1e-200, 1e-200], "y"), (3, [-1.0, 0.0], None)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>, query_id string")
    found = neighbours.nearest(frame, F.col("vec_id") == 0, k=9).collect()
    assert [r["vec_id"] for r in found] == [2, 2, 1, 3]
    assert np.allclose([r["score"] for r in found], [1, 1, 4 / 20**0.5, -(0.5**0.5)])


def test_nearest_vectors(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(600, 16))
    vectors[100:140] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (950, [0.0] * 16), (1000, [float("nan")] * 16), (1050, [None] * 16), (1100, [])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = neighbours.nearest(frame, F.col("vec_id") % 50 == 0).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    hits = 0
    for query in range(0, 600, 50):
        score = unit @ unit[query]
        score[query] = -2
        best = np.lexsort((np.arange(600), -score.round(12)))[:5]
        mine = sorted((r for r in found if r["query_id"] == query), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == [1, 2, 3, 4, 5]
        assert all(abs(r["score"] - score[r["vec_id"]]) < 1e-12 for r in mine)
        hits += len({r["vec_id"] for r in mine} & set(best.tolist()))
    assert len(found) == 60 and hits >= 54
    assert [r["vec_id"] for r in found if r["query_id"] == 0] == [100, 101, 102, 103, 104]
    few = neighbours.nearest(frame.where("vec_id in (0, 7)"), F.col("vec_id") == 0).collect()
    assert [r["vec_id"] for r in few] == [7]
    assert neighbours.nearest(frame.where("false"), F.lit(True)).count() == 0


def test_pipeline_stages_keep_the_columns(spark, data_root):
    folder = f"{data_root}/sf0.001"
    documents = docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.schema.names == documents.schema.names
        docs = corpus_pipeline.stored(kept, name)
        assert docs.count() > 0
    assert corpus_pipeline.packed_sequences(spark, docs, folder).agg(F.sum("length")).first()[0] > 0
