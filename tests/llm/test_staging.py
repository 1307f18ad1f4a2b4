"""Staged tables and the memory of Python workers."""

from crashcast.llm.staging import Staging, forget_models, one_per_worker, prepare_workers


def test_worker_keeps_the_last_model_only():
    built = []

    @one_per_worker
    def first(name):
        built.append(name)
        return [name]

    @one_per_worker
    def second(name):
        built.append(name)
        return [name]

    assert first("a") is first("a") and second("a") == ["a"] and first("a") == ["a"]
    assert built == ["a", "a", "a"]
    forget_models()
    assert first("a") == ["a"] and len(built) == 4


def test_batches_are_bounded_by_bytes(spark):
    prepare_workers(spark)
    texts = spark.range(0, 3000, 1, 1).selectExpr("repeat('x', 10000) AS text")  # 30 MB
    counts = texts.mapInPandas(lambda batches: (b.agg(n=("text", "size")).rename(columns={"text": "n"}) for b in batches), "n long")
    sizes = [r.n for r in counts.collect()]
    assert sum(sizes) == 3000 and max(sizes) < 1000


def test_staged_table_leaves_the_session_as_it_was(spark):
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    table = Staging(spark, "test").put("counts", spark.range(100).selectExpr("id % 7 AS k").groupBy("k").count())
    assert spark.conf.get(name) == before and {r["count"] for r in table.collect()} == {14, 15}
