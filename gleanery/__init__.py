"""PySpark analytics for web logs, crawled pages, social posts and tabular records."""

__version__ = "0.1.0"
