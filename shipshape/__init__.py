"""shipshape: order-fulfilment analytics on Apache Spark.

The library loads marketplace extracts (orders, order lines, reviews, customers,
sellers, products) into typed raw tables, models them as a star schema, and
reports how often deliveries are on time, how often customers are satisfied and
how often both hold ("perfect orders"), overall and by seller, category, region
and time. Structured Streaming keeps the fact table current as order changes
arrive.

Layout:

- ``sources``   readers and loaders: raw tables, staged CSV files, landing lines
- ``functions`` column expressions: KPI flags, exact percentages, text and time helpers
- ``operators`` DataFrame -> DataFrame transformations: star schema, KPIs, audits,
                change capture, delivery, seller, customer and review analytics
- ``plans``     the runnable jobs, each a function of ``(spark, root)`` over a folder
                of raw tables
- ``streaming`` incremental refresh and change-feed jobs on Structured Streaming
"""

__version__ = "0.1.0"
