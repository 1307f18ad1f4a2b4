"""What text-corpus jobs need around their own work: staged tables, and Python workers with bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashcast.session import fresh_path, ship_package

#: Most bytes of rows that a Python worker gets at once; a single longer row still comes whole.
BATCH_BYTES = "8m"
#: Queries into which a step that shuffles most of its input is divided.
TURNS = 4


def prepare_workers(spark: SparkSession) -> None:
    """Makes this package known to Python workers and bounds their batches by bytes.

    Texts differ in length by orders of magnitude, so a number of rows is no
    bound on memory.  The setting stays with the session, because results are
    computed after the function that describes them has returned.
    """
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


_models: dict[tuple, object] = {}


def forget_models() -> None:
    """Frees the model that this Python worker keeps; workers outlive the jobs they serve."""
    _models.clear()


def one_per_worker(build: Callable) -> Callable:
    """Remembers what ``build`` returned last; a worker keeps one model, whichever function built it."""

    @wraps(build)
    def get(*args):
        key = (build.__module__, build.__qualname__, *args)
        if key not in _models:
            forget_models()
            _models[key] = build(*args)
        return _models[key]

    return get


@contextmanager
def _shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Shuffle files of a query run inside are deleted when it ends, not at some later garbage collection."""
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


class Staging:
    """Named Parquet tables under a new folder of the cluster's shared work folder.

    A staged table cuts the lineage, so a lost executor costs only the tasks
    it was running, and steps that read it twice compute it once.
    """

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = fresh_path(spark, label)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def put(self, name: str, df: DataFrame) -> DataFrame:
        """Writes ``df`` and returns the written table."""
        with _shuffles_freed(self.spark):
            df.write.parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def put_in_turns(self, name: str, build: Callable[[Callable[[str], Column]], DataFrame]) -> DataFrame:
        """Writes a table by several queries, so that only the shuffle files of one of them are on disk at a time.

        ``build`` gets a function that tells, from a column of numbers by name,
        whether a row is in turn; rows that have to meet must agree in that column.
        """
        for turn in range(TURNS):
            df = build(lambda column, turn=turn: F.pmod(F.xxhash64(column), F.lit(TURNS)) == turn)
            with _shuffles_freed(self.spark):
                df.write.mode("append").parquet(self.path(name))
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def drop(self, *names: str) -> None:
        """Deletes tables that this object wrote and that no pending result reads."""
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(self.path(name))
            path.getFileSystem(conf).delete(path, True)


def other_columns(df: DataFrame, *added: str) -> list[str]:
    """Columns of ``df`` (quoted) that keep their place when columns called ``added`` are written anew."""
    taken = {name.lower() for name in added}
    return [f"`{name.replace('`', '``')}`" for name in df.columns if name.lower() not in taken]


def add_fields(df: DataFrame, struct: Column, *names: str) -> DataFrame:
    """Adds the fields called ``names`` of a computed struct as columns, replacing columns of these names."""
    kept = other_columns(df, *names)
    found = "_" * (1 + max(map(len, df.columns)))  # longer than any other name
    return df.select(*kept, struct.alias(found)).select(*kept, *[f"{found}.{name}" for name in names])
