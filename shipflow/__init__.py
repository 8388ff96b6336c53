"""shipflow: shipment-event analytics on Spark.

Parses JSON shipment status events from a message stream or table, keeps an
event log and running aggregates with Structured Streaming, and computes
batch reports, lifecycle and data-quality checks over the stored log.

Subpackages:

- ``functions``: column expressions (parsing, event time, pricing, formats)
- ``operators``: DataFrame-to-DataFrame operators (metrics, lifecycle, quality, reports)
- ``sources``: table scans, result tables, message streams and sinks
- ``streaming``: streaming jobs (ingest, running aggregates, shipment state)
- ``plans``: ready jobs that read a folder of tables and return a result
"""

__version__ = "0.1.0"
