"""Export jobs for a recommendation service, built on the library's components.

Each job is a function ``(spark, data_dir)`` that reads ``<data_dir>/<name>.parquet`` and returns a
DataFrame. Jobs that write output also take ``out_dir``. Rerunning with the same directory skips completed
exports; if it is omitted, the job writes to a new directory under ``spark.checkpoint.dir``.
"""
