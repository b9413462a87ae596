"""tidewell: incremental data pipelines on plain Spark and Parquet.

Packages: ``sources`` (tables and files), ``operators`` (change data capture,
merge, expectations, loading, publishing, maintenance), ``functions``
(column helpers and SQL functions), ``streaming`` (file streams, sinks,
streaming change application) and ``plans`` (the bookstore jobs).
"""

__version__ = "0.1.0"
