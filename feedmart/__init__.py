"""feedmart: typed, business-named data products from a wide consumer-attribute feed.

The package is organised by role:

* ``sources``   - reading the raw tables, resolving the batch pointer, delimited text I/O.
* ``functions`` - column expressions: type conversion, key normalisation.
* ``operators`` - DataFrame -> DataFrame building blocks: product dictionaries,
  the product projection, unpivoting, pair co-occurrence, connected components,
  resumable state tables.
* ``plans``     - end-to-end batch jobs and reports, each taking ``(spark, tables_dir)``.
* ``streaming`` - Structured Streaming versions of the jobs that follow arriving data.
"""

__version__ = "0.1.0"
