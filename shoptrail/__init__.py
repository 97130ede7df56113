"""Clickstream analytics for an online shop, written with Spark DataFrames and Structured Streaming."""

from shoptrail.runtime import build_session
from shoptrail.sinks.database import DatabaseStore
from shoptrail.sinks.folder import FolderStore
from shoptrail.sources.database import Database
from shoptrail.sources.tables import ShopTables

__all__ = ["Database", "DatabaseStore", "FolderStore", "ShopTables", "build_session"]
