"""tallyhouse: warehouse loading, changing and querying on stock Spark.

The package turns the everyday work of a sales data warehouse into Spark
jobs: landing CSV and Parquet feeds with strict or quarantining loads,
cleaning and aggregating order lines and shopper profiles, applying
deletes, updates, merges and slowly changing dimensions to stored tables,
building a star schema with generated surrogate keys, replaying a table
edit log to answer version and history questions, re-laying out stored
tables (clustering, compaction, bucketing), profiling columns, and copying
an order feed table to table as a Structured Streaming query.

Layout:

* ``sources``   readers, loads and sinks (CSV, Parquet, external tables,
  file inventories)
* ``functions`` column expressions (strict text-to-number and
  text-to-time parsing, date keys)
* ``operators`` DataFrame-to-DataFrame building blocks (row changes,
  merges, generated keys, constraints, dimensions, layout, profiles,
  table history)
* ``plans``     named jobs over the warehouse tables, each a function of
  ``(spark, folder)`` returning a DataFrame
* ``streaming`` Structured Streaming copies of the order feed
"""

__version__ = "0.1.0"
