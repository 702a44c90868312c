"""The jobs: reports, pivots, documents, loads, ingestion, migration and analytics.

Every public job takes ``(spark, source, **parameters)``, where ``source`` is
a folder of the model's Parquet tables, a mapping of DataFrames or a
:class:`ledgerline.sources.Catalog`, and returns a DataFrame.  Jobs that
write take a ``target`` folder; without one they use a fresh folder under
the session's ``spark.checkpoint.dir``.
"""
