"""Real-time commerce analytics on Spark.

Turns app logs and database change logs into daily active devices, revenue
totals and hourly curves, coupon-abuse alerts, a searchable sale-detail table,
and keyed rolling aggregates over sensor and text streams. Every operator is a
DataFrame -> DataFrame function; batch and streaming jobs share them.
"""

__version__ = "0.1.0"
