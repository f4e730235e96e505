"""deskmetrics: support-desk ticket analytics on Apache Spark.

Reports on request volume, shift inference, throughput, service levels and
moderator scorecards, each a lazy DataFrame transformation; see ``jobs`` for
the ready-to-run entry points.
"""

__version__ = "0.1.0"
