"""salespulse: monthly sales-force activity reporting on Spark.

From monthly employee snapshots and two deal feeds it resolves the
reporting month, selects eligible agents, classifies their deals by
property class, groups agents by tenure, and produces deal-level reports,
per-agent and per-city pivots, and a month-partitioned activity mart that
is refreshed one month at a time.
"""

__version__ = "0.1.0"
