"""Named jobs. Each ``name(spark, folder)`` reads the tables stored in ``folder`` as
``<table>.parquet`` and returns the job's result as a lazy DataFrame.

Jobs that also write (a JSON report, a database table, text files, a new snapshot) have
a separate ``write_*`` or ``run_*`` function that takes explicit paths.
Where a job's result can be stated in SQL, the module keeps that SQL beside the job as
an independent check (``*_SQL`` constants, written for DuckDB over the same tables).
"""
