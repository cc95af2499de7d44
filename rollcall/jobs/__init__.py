"""Ready-to-run jobs over a folder of landing tables.

Each job takes ``(spark, tables_dir)``, reads the tables it needs with fixed
schemas and returns a DataFrame.  Jobs that write (outputs, ledgers, lookup
files, pending suggestions) write into a fresh run folder under the shared
folder named by ``spark.checkpoint.dir``.  Where a job's result can be stated
in SQL, the SQL sits beside it as a constant ending in ``_SQL``; it runs over
the same tables registered as views under their names.
"""
