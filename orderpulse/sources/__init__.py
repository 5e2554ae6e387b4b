"""Sources: landed feed tables, raw answer parsing and paged listings."""

from orderpulse.sources.tables import FEED_TABLES, LandingArea, stream_path, table_path

__all__ = ["FEED_TABLES", "LandingArea", "stream_path", "table_path"]
