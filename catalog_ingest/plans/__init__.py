"""Named jobs and reports over a data folder.

Each public function takes ``(spark, data_dir)``; ``data_dir`` holds the
tables ``product_topic``, ``product_rows``, ``offset_commits`` and
``archive_lines`` as Parquet. Jobs that write stage their output under the
shared folder named by ``spark.checkpoint.dir``.
"""
