"""Reading the collision feed itself: a Spark data source with one partition per day.

``spark.read.format("collision_feed")`` returns raw responses in the shape of
the landed feed table, ``(dataset, request_day, page, fetched_at, status,
body)``, so the same conform / load jobs run on it.  Each requested day is an
input partition; an executor fetches that day's pages, asking for
``page_size`` records at a time until an empty page or an error; a server may
send fewer than asked for.  All pages of a day carry the time its fetch began,
so a fetch across midnight stays one fetch.  A page without a complete answer
(no connection, a timeout, a body that is no JSON array) has status 0 and makes
the fetch a failed one.  Bodies are kept as text and typed by the conform step.

Transports:

* ``http``: ``GET {url}?$where=crash_date='{day}T00:00:00'&$limit=..&$offset=..`` with
  optional basic authentication (``user`` / ``password`` options);
* ``files``: responses stored as ``{url}/{dataset}/{YYYY-MM-DD}/page-{n}.json``
  (used to replay captured responses), in a folder that all executors see; a
  day without a first page file answers 404.
"""

from __future__ import annotations

import base64
import datetime as dt
import http.client
import json
import os
import urllib.error
import urllib.parse
import urllib.request

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from crashcast import schemas
from crashcast.session import ship_package

FORMAT = "collision_feed"
DEFAULT_PAGE_SIZE = 50000
# Status of a page for which no complete answer came.
NO_ANSWER = 0


class DayPartition(InputPartition):
    """One requested day of one dataset."""

    def __init__(self, day: str):
        super().__init__(day)
        self.day = day


def _fetch_http(options: dict, day: str, offset: int, limit: int) -> tuple[int, str]:
    query = urllib.parse.urlencode(
        {"$where": f"crash_date = '{day}T00:00:00'", "$limit": limit, "$offset": offset, "$order": ":id"}
    )
    request = urllib.request.Request(f"{options['url']}?{query}")
    if options.get("user"):
        token = base64.b64encode(f"{options['user']}:{options.get('password', '')}".encode()).decode()
        request.add_header("Authorization", f"Basic {token}")
    timeout = float(options.get("timeout", "60"))
    try:
        with urllib.request.urlopen(request, timeout=timeout) as response:
            return response.status, response.read().decode("utf-8")
    except urllib.error.HTTPError as exc:
        return exc.code, exc.read().decode("utf-8", "replace")
    except (OSError, http.client.HTTPException, UnicodeDecodeError) as exc:
        return NO_ANSWER, str(exc)


def _fetch_files(options: dict, dataset: str, day: str, page: int) -> tuple[int, str]:
    path = os.path.join(options["url"], dataset, day, f"page-{page}.json")
    if not os.path.exists(path):
        return (200, "[]") if page else (404, "Not Found")
    with open(path, encoding="utf-8") as handle:
        return 200, handle.read()


def _record_count(body: str) -> int | None:
    """Number of records in a page; None if the body is no JSON array."""
    try:
        records = json.loads(body)
    except ValueError:
        return None
    return len(records) if isinstance(records, list) else None


class FeedReader(DataSourceReader):
    def __init__(self, options: dict):
        self.options = dict(options)
        self.dataset = self.options["dataset"]
        if self.dataset not in schemas.DATASET_SCHEMAS:
            raise ValueError(f"unknown dataset {self.dataset!r}")
        self.start = dt.date.fromisoformat(self.options["start"])
        self.end = dt.date.fromisoformat(self.options["end"])
        self.page_size = int(self.options.get("page_size", DEFAULT_PAGE_SIZE))
        self.transport = self.options.get("transport", "http")

    def partitions(self):
        n = max((self.end - self.start).days + 1, 0)
        return [DayPartition((self.start + dt.timedelta(days=i)).isoformat()) for i in range(n)]

    def read(self, partition: DayPartition):
        day = dt.date.fromisoformat(partition.day)
        fetched = dt.datetime.now(dt.timezone.utc)
        page = offset = 0
        while True:
            if self.transport == "files":
                status, body = _fetch_files(self.options, self.dataset, partition.day, page)
            else:
                status, body = _fetch_http(self.options, partition.day, offset, self.page_size)
            records = _record_count(body) if status == 200 else None
            if status == 200 and records is None:
                status = NO_ANSWER
            if page == 0 or records != 0:
                yield (self.dataset, day, page, fetched, status, body)
            if not records:
                return
            page += 1
            offset += records


class FeedDataSource(DataSource):
    """``collision_feed``: raw feed pages of one dataset for a range of days."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self):
        return schemas.FEED_PAGES

    def reader(self, schema):
        return FeedReader(self.options)


def register(spark: SparkSession) -> None:
    """Registers the ``collision_feed`` format with the session."""
    ship_package(spark)
    spark.dataSource.register(FeedDataSource)


def read_feed(
    spark: SparkSession,
    dataset: str,
    start: dt.date | str,
    end: dt.date | str,
    url: str,
    transport: str = "http",
    page_size: int = DEFAULT_PAGE_SIZE,
    **options: str,
) -> DataFrame:
    """Fetches the raw pages of ``dataset`` for every day in [start, end], one partition per day."""
    register(spark)
    reader = (
        spark.read.format(FORMAT)
        .option("dataset", dataset)
        .option("start", str(start))
        .option("end", str(end))
        .option("url", url)
        .option("transport", transport)
        .option("page_size", str(page_size))
    )
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load()


def land_feed(
    spark: SparkSession,
    dataset: str,
    start: dt.date | str,
    end: dt.date | str,
    url: str,
    landing: str,
    transport: str = "http",
    page_size: int = DEFAULT_PAGE_SIZE,
    **options: str,
) -> DataFrame:
    """Fetches the days once and appends the raw pages to the landing table at ``landing``.

    Loads then read the landed pages, so every branch of a load (valid rows,
    quarantine, report) sees the same fetch and nothing is fetched twice.
    Returns the pages of this fetch read back from the landing table.
    """
    pages = read_feed(spark, dataset, start, end, url, transport, page_size, **options)
    batch = f"{dataset}-{dt.datetime.now(dt.timezone.utc).strftime('%Y%m%dT%H%M%S%f')}"
    pages.withColumn("landing_batch", F.lit(batch)).write.mode("append").partitionBy("landing_batch").parquet(landing)
    landed_schema = T.StructType(schemas.FEED_PAGES.fields + [T.StructField("landing_batch", T.StringType())])
    return (
        spark.read.schema(landed_schema)
        .parquet(landing)
        .where(f"landing_batch = '{batch}'")
        .drop("landing_batch")
    )
