"""Settlement-risk analytics on Spark.

Finds securities trades likely to fail settlement ("suspensions") and serves the
operations team's risk reporting: trade labels and features computed with
window functions, time-based train/test split and Spark ML classifiers,
scoring of new trades, an incremental star-schema warehouse and the dashboard
aggregations, all as distributed DataFrame plans.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
