"""Named entry points for all reports and jobs, each taking a SparkSession and a data directory.

Those that write output also accept ``out_dir``. If it is omitted, they write to a new directory
under ``spark.checkpoint.dir``. Reusing an ``out_dir`` overwrites or resumes the previous run.
"""
