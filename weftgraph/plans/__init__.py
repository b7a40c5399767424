"""Named jobs over a folder of input tables.

Every job is a function ``job(spark, data_dir) -> DataFrame`` that reads the parquet tables
of ``data_dir`` (``nt_lines``, ``graph_files``, ``triple_changes``, ``query_lines``,
``prefixes`` and the order tables) and returns its result lazily. Jobs that must write
(stores, streams, resumable loads) write under a fresh folder of the session's
``spark.checkpoint.dir`` and return the table they wrote, read back.
"""
