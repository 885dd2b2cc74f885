"""Request-versus-shipment reconciliation on Spark.

A *run* is one load sheet of one building site: what the site requested and
what the warehouse loaded. Every job here reconciles any number of runs in one
Spark job, keyed by ``run_id``, using DataFrame operations only.
"""

__version__ = "0.4.0"
