"""tarmac: departure punctuality and weather analytics on Apache Spark.

Landed flight and weather responses plus an airport reference file are
flattened into raw tables, cleaned into stage tables and aggregated into a
daily gold table of punctuality and weather figures per departure airport
and airline. Every operator is a lazy ``DataFrame -> DataFrame`` function
built from Spark's own expressions, so Catalyst plans, prunes and pushes
down the whole chain.
"""

__version__ = "0.1.0"
