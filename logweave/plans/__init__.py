"""The named analytics jobs.

Each job is a function ``job(spark, base, **params) -> DataFrame`` where
``base`` is the folder holding the stored tables (``<base>/<table>.parquet``).
Jobs that also write (facts, exports, database tables) do so into folders
passed as parameters or into a fresh folder under the cluster's shared
checkpoint folder, and return the rows they produced.
"""
