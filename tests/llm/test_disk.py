"""Steps that shuffle most of their input do so in turns, which bounds the disk they take at once."""

from contextlib import contextmanager
from pathlib import Path

import numpy as np

from crashcast.llm import jaccard, staging


def test_linking_documents_never_shuffles_all_shingles_at_once(spark, monkeypatch):
    folders = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()
    written = []

    def size():
        return sum(f.stat().st_size for folder in folders for f in Path(folder.getPath()).rglob("shuffle_*.data"))

    @contextmanager
    def measured(_):
        before = size()
        yield
        written.append(size() - before)

    monkeypatch.setattr(staging, "_shuffles_freed", measured)
    numbers = np.random.default_rng(3).integers(0, 10**6, (400, 1000))
    texts = [" ".join(f"w{n}" for n in row) for row in numbers]  # made up for the test
    docs = spark.createDataFrame([*enumerate(texts), (400, texts[0] + " more")], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in jaccard.link_documents(docs).collect()}
    assert found == {i: i % 400 for i in range(401)}
    # A quarter of all shingles has to meet, at 16 bytes and more each.
    assert 0 < max(written) < 400 * 1000 / 4 * 16


def test_a_table_written_in_turns_has_every_row_once(spark):
    stage = staging.Staging(spark, "turns-test")
    rows = spark.range(100).selectExpr("id % 30 AS n", "id").union(spark.sql("SELECT NULL, 100L"))
    counts = stage.put_in_turns("counts", lambda now: rows.where(now("n")).groupBy("n").count())
    assert sorted(counts.collect(), key=str) == sorted(rows.groupBy("n").count().collect(), key=str)


def test_whole_sets_are_fetched_only_for_documents_that_can_be_similar(spark, monkeypatch):
    compared = []

    def counted(pairs, sets, percent, similar=jaccard._similar):
        compared.extend(pairs.select("a", "b").collect())
        return similar(pairs, sets, percent)

    monkeypatch.setattr(jaccard, "_similar", counted)
    numbers = np.random.default_rng(4).integers(0, 10**6, (100, 300))
    numbers[50:, :150] = numbers[:50, :150]
    # Made up for the test: each text shares half with another, and every tenth has a copy with one more word.
    texts = [" ".join(f"w{n}" for n in row) for row in numbers]
    docs = [*enumerate(texts), *[(100 + i, texts[i] + " more") for i in range(0, 100, 10)]]
    found = {r.doc_id: r.component_id for r in jaccard.link_documents(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert found == {i: i % 100 for i, _ in docs}
    assert len(compared) == 10
