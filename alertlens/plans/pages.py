"""Jobs over landed search-response pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from alertlens.operators.pages import page_records, poll_overlap, unnest_pages
from alertlens.sources.pages import read_pages
from alertlens.sources.tables import table_path


def pages(spark: SparkSession, folder: str) -> DataFrame:
    """The landed search pages."""
    return read_pages(spark, table_path(folder, "search_pages"))


def search_page_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One row per message of every landed search page."""
    return unnest_pages(pages(spark, folder))


def collect_search_pages(spark: SparkSession, folder: str, servers: str | None = None,
                         out_path: str | None = None) -> DataFrame:
    """Publish every page element as an alert-topic record (Kafka or a folder)."""
    from alertlens.plans.wire import publish_records
    return publish_records(spark, page_records(pages(spark, folder)), "collected_pages", servers, out_path)


def page_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Per poll: messages, messages new to the query, and a possible gap."""
    return poll_overlap(pages(spark, folder))
