"""marketlake: sales analytics for an online marketplace on Apache Spark.

Raw marketplace exports (customers, orders, items, payments, reviews,
products, sellers, zip-code points) are cleaned, modelled as a star schema
and aggregated into sales reports.  Every operator is a plain function over
Spark ``DataFrame`` or ``Column`` objects, so plans stay lazy and Catalyst
sees the whole query.

Packages:

* ``marketlake.sources``   readers and writers: tables, ZIP archives, CSV, Parquet
* ``marketlake.functions`` column expressions: text, time, money, geography
* ``marketlake.operators`` table operators: cleaning, star schema, reports, analytics
* ``marketlake.plans``     jobs over a folder of tables: silver, gold, refresh, queries
* ``marketlake.streaming`` Structured Streaming versions of the running reports
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
