"""Warehouse analytics on Spark: stock movements, anomalies, orders, alerts and logs."""

__version__ = "0.1.0"
