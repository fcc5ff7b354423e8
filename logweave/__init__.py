"""logweave: Spark-native analytics for telephone-directory service logs.

The package turns raw app, API, search and web-access log lines into tables,
cleans event times, device identifiers and phone numbers, locates IPv4
addresses in a range dimension, and computes page views, unique visitors,
logins, online time, frequency distributions and top-k reports.

Layout:

* ``functions``  column expressions (field extraction, IP encoding, phone cleaning, times)
* ``operators``  DataFrame -> DataFrame transformations (parsing, geography, sessions, metrics)
* ``sources``    readers and writers (Parquet, text, JDBC, catalog tables)
* ``plans``      the named analytics jobs, each a function of (spark, table folder)
* ``streaming``  incremental versions of the fact and session jobs
"""

__version__ = "0.1.0"
