"""tripflow: taxi and for-hire trip analytics on Apache Spark.

The package turns raw monthly trip records into safe-to-rerun master tables,
staged and conformed trip models, revenue, growth and percentile marts,
data-quality reports and event-time route sessions. Every job is a plain
DataFrame / Spark SQL / Structured Streaming plan, so Catalyst and adaptive
execution choose the physical strategy.
"""

from tripflow.session import configure, work_dir

__all__ = ["configure", "work_dir"]
