"""paddock: a Spark-native analytics engine for motor-racing championship data.

Raw deliveries (CSV and JSON files, or the Parquet tables they were captured in)
are loaded into typed silver tables with lineage columns, joined into a wide
gold race-results table, and ranked into season standings. Around that core
pipeline sit analytic reports (laps, pit stops, qualifying, careers), data
quality checks, incremental loaders, streaming jobs and a few learned models.

Every job is a DataFrame program: Spark plans, partitions and shuffles the work.
"""

__all__ = ["session", "sources", "sinks", "functions", "operators", "plans", "streaming"]
