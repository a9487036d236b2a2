"""Retail analytics on Spark.

The package takes the eight raw retail sources (suppliers, products, stores,
loyalty members, sales, channel visits, stock counts and returns) through a
raw, a clean and an analytics layer. Every table is a plain DataFrame
transformation on Spark's built-in operators, so Catalyst prunes columns,
pushes filters into the Parquet scans and picks the join strategy.

Sub-packages:

* ``sources``   - declared schemas, readers, landing, CSV/Parquet/JDBC export.
* ``functions`` - column expressions and the documented code lists.
* ``operators`` - reusable building blocks: cleaning, trailing windows,
  distributed global ranking, bounded broadcast joins.
* ``plans``     - the business tables (dimensions, facts, KPIs, reports).
* ``streaming`` - Structured Streaming versions of the incremental tables.
* ``jobs``      - one function per named query, taking ``(spark, source_dir)``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
