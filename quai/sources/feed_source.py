"""The paged line-report feed as a Spark data source: ``spark.read.format("line_report_feed")``.

One request on the driver asks for the first page and its total, which cuts the run
into ranges of pages. Each range is a partition, fetched by its own task. The API key
and the transport belong to the registered source, so they stand in no plan.

Options: ``baseUrl``, ``since``, ``runId``, and optionally ``count`` (reports per
page, 100) and ``pagesPerTask`` (10).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from quai.sources.rest import MOST_PAGES, Transport, build_url, fetch_one, http_get, now, total_result

# Ship this module's code with each task, so executors need not have the
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NAME = "line_report_feed"
ENDPOINT = "line_reports/line_reports"
PAGES = ("fetch_id long, requested_at timestamp, landed_at timestamp, run_id long, url string, since string, "
         "page_size int, start_page int, status int, body string")


@dataclass
class PageRange(InputPartition):
    """Pages first .. last of a run; the first response of all comes along, as it is there already."""

    first: int
    last: int
    fetched: tuple | None = None


class FeedReader(DataSourceReader):
    def __init__(self, options: dict, api_key: str | None, transport: Transport, retries: int):
        self.base_url, self.since, self.run_id = options["baseUrl"], options["since"], int(options["runId"])
        self.count, self.together = int(options.get("count", 100)), int(options.get("pagesPerTask", 10))
        self.api_key, self.transport, self.retries = api_key, transport, retries

    def row(self, page: int | None) -> tuple:
        """Fetch one page; its row has the columns of ``feed_pages``."""
        params = {"since": self.since, "count": self.count} | ({} if page is None else {"start_page": page})
        url, asked = build_url(self.base_url, ENDPOINT, params), now()
        status, body = fetch_one(url, self.api_key, retries=self.retries, transport=self.transport)
        number = self.run_id * MOST_PAGES + (0 if page is None else page + 1)
        return number, asked, now(), self.run_id, url, self.since, self.count, page, status, body

    def partitions(self) -> list[PageRange]:
        first = self.row(None)
        last = total_result(first[-1]) // self.count if first[-2] == 200 else 0
        if last + 1 >= MOST_PAGES:
            raise ValueError(f"a run of {last + 1} pages would share fetch ids with the next run")
        return [PageRange(1, 0, first)] + [PageRange(i, min(i + self.together - 1, last)) for i in range(1, last + 1, self.together)]

    def read(self, partition: PageRange) -> Iterator[tuple]:
        if partition.fetched:
            yield partition.fetched
        for page in range(partition.first, partition.last + 1):
            yield self.row(page)


def register_feed(spark: SparkSession, api_key: str | None = None, transport: Transport = http_get, retries: int = 2) -> None:
    """Make the feed readable by its format name in this session."""

    class FeedSource(DataSource):
        @classmethod
        def name(cls) -> str:
            return NAME

        def schema(self) -> str:
            return PAGES

        def reader(self, schema) -> DataSourceReader:
            return FeedReader(self.options, api_key, transport, retries)

    spark.dataSource.register(FeedSource)
