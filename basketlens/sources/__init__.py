"""Readers for the raw feeds and the published result tables."""

from basketlens.sources.feeds import (FEED_SCHEMAS, FEEDS, ROW_ORDER, feed_audit,
                                      ingest_raw_feeds, read_all_feeds, read_csv_feed,
                                      read_feed)
from basketlens.sources.results import RESULT_SCHEMAS, load_result, load_results, publish

__all__ = [
    "FEED_SCHEMAS", "FEEDS", "ROW_ORDER", "feed_audit", "ingest_raw_feeds", "read_all_feeds",
    "read_csv_feed", "read_feed", "RESULT_SCHEMAS", "load_result", "publish",
]
