"""Weekly retail-sales analytics on Spark.

The package turns four raw tables (stores, weekly context, department sales lines and
unlabelled weeks) into one enriched weekly-sales table and answers business questions,
trains a sales forecaster and segments stores, all as Spark DataFrame jobs.

Layout:

* ``sources``   - declared schemas, table readers and writers, the storage zone
* ``functions`` - column expressions shared by every job (exact money sums, rounding, bands)
* ``operators`` - DataFrame -> DataFrame building blocks: enrichment, data quality,
                  business questions, ranking over large groups, layout tools
* ``models``    - Spark ML pipelines: the sales forest, store clustering, diagnostics
* ``streaming`` - incremental and streaming maintenance of derived tables
* ``plans``     - end-to-end jobs of ``(spark, data_dir)`` that read the raw tables
"""

__version__ = "0.1.0"
