"""Fraud analytics for bank transactions on Apache Spark.

Each package depends only on those listed before it: ``functions`` (column expressions), ``primitives``
(skew-resistant joins and running totals), ``sources`` (readers and persisted tables), ``operators``
(analyses), ``ml`` (preprocessing and models), ``plans`` and ``streaming`` (batch and streaming jobs),
and ``queries`` (predefined queries over a directory of tables).
"""

__version__ = "0.1.0"
