"""checkpost: traffic-stop analytics on Apache Spark.

The package turns delivered stop logs into a typed stop ledger, answers a
catalogue of reports over that ledger, predicts outcomes for new stops from
matching past stops, and keeps figures current over streams of new logs.
Every operator is a DataFrame transformation built from Spark's own
functions, so Catalyst can prune, push down and fuse it.
"""

__version__ = "0.1.0"
