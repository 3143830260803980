"""swipeworks: card-payment analytics as Spark DataFrame jobs.

The library profiles raw transaction tables, derives time, location and
per-card behaviour features, fits encoders and outlier scores on training
rows, ranks features by correlation, and trains, evaluates and applies
Spark ML models that estimate amounts and flag fraud.

Layout:

* ``sources``   -- typed reads of the transaction tables, sinks, ingest job
* ``functions`` -- stateless Column builders (time, demographics, geometry)
* ``operators`` -- DataFrame-in, DataFrame-out building blocks: fitted
  encoders, card behaviour windows, profiles, correlation, repair, metrics
* ``plans``     -- table-level jobs of ``(spark, data_dir)`` built from the
  operators: reports, feature sets, model jobs, studies and tuning
* ``streaming`` -- Structured Streaming jobs over the live transaction feed
"""

__version__ = "0.1.0"
