"""Ready jobs: each reads a folder of shipment tables and returns one result DataFrame.

Every job takes ``(spark, data_dir)``, where ``data_dir`` holds
``shipment_log.parquet``, ``shipment_messages.parquet``,
``shipment_records.parquet`` and ``stage_catalog.parquet``. Streaming jobs drain
the stored messages through their streaming query (checkpoint and output in a
fresh folder under the session's checkpoint root) and return the written table.
"""
