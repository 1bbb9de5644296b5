"""martkit: retail sales analytics and data quality on Spark.

The package turns raw retail drops (point-of-sale lines, web orders, order-API
pages and two master tables) into checked, cleansed and aggregated tables:

* ``martkit.sources``   -- readers and writers for drops, bronze, silver and gold;
* ``martkit.functions`` -- column expressions shared by every operator;
* ``martkit.operators`` -- quality checks, cleansing, conforming, marts,
  measures and report queries, all plain DataFrame -> DataFrame functions;
* ``martkit.plans``     -- multi-step jobs: the daily run, silver and gold
  builds, and the incremental (upsert) maintenance of the fact table;
* ``martkit.streaming`` -- Structured Streaming versions of the store silver
  table and its daily totals;
* ``martkit.jobs``      -- one ready-made job per published query, taking a
  session and a folder of source tables.
"""

__version__ = "0.1.0"
