"""Clinical risk warehouse on Spark.

Types raw health-survey extracts, keeps their change history as type-2 slowly
changing dimensions, builds a patient and calendar star schema, scores every
patient with weighted rules (risk index, traffic-light priority, main risk
condition) and checks data quality from staging onwards.

Layout:

* :mod:`clinrisk.functions` - column functions (strict casts, dates, keys).
* :mod:`clinrisk.operators` - schema-independent DataFrame operators (typing,
  change history, joins, aggregates, scoring, quality checks).
* :mod:`clinrisk.sources` - declared raw tables, checked readers and stores.
* :mod:`clinrisk.plans` - the clinical model built from those operators.
* :mod:`clinrisk.streaming` - the histories and visit counts kept from streams.
* :mod:`clinrisk.jobs` - runnable jobs of ``(spark, root)``.
"""

__version__ = "0.1.0"
