"""vellum: a Spark-native engine for the data work of a dataset catalogue.

The catalogue is a hierarchy host / account / group / artifact / version / file,
published as JSON-LD documents. This package turns the raw landed inputs of such a
catalogue (fetched documents, download logs, file bytes, release submissions,
collection query answers and user requests) into tables, set-at-a-time:

* ``sources``    read and land inputs (documents, query answers, files) and write outputs
* ``functions``  column expressions: identifiers, codecs, distribution strings, checksums
* ``operators``  DataFrame -> DataFrame building blocks (flatten, resolve, validate, ...)
* ``plans``      complete jobs of the form ``job(spark, folder) -> DataFrame``
* ``streaming``  the same jobs kept current over a stream of landing rows
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
