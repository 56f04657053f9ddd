"""Queries that call the traffic-report API and land its responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quai.plans.stations import DEFAULT_LINE_REPORTS_BASE, line_report_requests
from quai.sources.rest import Transport, fetch, http_get, paged_fetch


def fetch_reports_by_line(spark: SparkSession, root: str, base_url: str = DEFAULT_LINE_REPORTS_BASE,
                          api_key: str | None = None, max_parallel: int = 8, transport: Transport = http_get) -> DataFrame:
    """Fetch each station-export line's reports from the per-line endpoint, one request per line.

    Returns line_ref, url, requested_at, landed_at, status and body, ready to land.
    """
    requests = line_report_requests(spark, root, base_url).select("line_ref", "url")
    return fetch(requests, "url", api_key, max_parallel=max_parallel, transport=transport)


def rest_paged_fetch(spark: SparkSession, base_url: str, since: str, run_id: int, count: int = 100,
                     api_key: str | None = None, max_parallel: int = 8) -> DataFrame:
    """The whole paged line-report feed fetched in parallel, as feed_pages rows."""
    return paged_fetch(spark, base_url, since, run_id, count, api_key=api_key, max_parallel=max_parallel)
