"""quarry: Spark-native batch and streaming analytics jobs.

The package is organised by concern:

- ``quarry.sources``   readers, writers, catalog tables and file layout rewrites
- ``quarry.functions`` column builders (money, dates, labels, text scoring)
- ``quarry.operators`` reusable DataFrame -> DataFrame operators
- ``quarry.plans``     the jobs themselves: HR reports, the title catalog,
                       the rental medallion pipeline, sales reports
- ``quarry.streaming`` Structured Streaming jobs over purchase events

Every job is a pure DataFrame transform plus a thin ``*_job(spark, root)``
entry point that reads the input tables from ``root`` and returns the result.
"""

__version__ = "0.1.0"
