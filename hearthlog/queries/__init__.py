"""Job and report entry points for a ``DataFolder``: ``query(spark, data_dir) -> DataFrame``.

Queries that depend only on the stage tables also accept the root folder of a ``Warehouse``.

The input folder is never modified. Jobs write their tables to scratch space, which lasts until the
application ends; call ``plans`` or ``streaming`` directly to persist them.

Where a query can be expressed in SQL, a ``<QUERY>_SQL`` constant next to it holds DuckDB reference
SQL for the standard policy, written for clarity rather than scale. The tests compare the results.
"""
