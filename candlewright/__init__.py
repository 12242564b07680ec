"""Market tick analytics on Spark: builds OHLCV bars and dashboards from trade tapes and topics."""

__version__ = "0.1.0"
