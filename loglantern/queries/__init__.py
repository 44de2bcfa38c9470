"""Ready-to-run jobs: functions that take ``(spark, data_dir)`` and return a DataFrame.

The data directory contains the tables defined in ``sources.tables``. Jobs that write do so under
``output``, which defaults to a new directory under ``spark.checkpoint.dir``. When rerun with the
same ``output``, a stream resumes and a batch job overwrites or completes its previous output.
"""
