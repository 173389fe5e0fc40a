"""starmart: Spark ETL and star schema analytics for a music service's event log and song catalogue."""

__version__ = "0.1.0"
