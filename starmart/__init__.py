"""starmart: a Spark-native star-schema warehouse for traffic-accident records.

Raw accident, vehicle and road-reading sheets are cleaned, de-duplicated and
keyed into four dimensions and one fact table, stored as Parquet, audited, and
reported on.  Every step is a DataFrame plan, so the same code runs on a laptop
and on a large cluster.
"""

__all__ = ["session", "schemas"]
