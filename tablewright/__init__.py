"""Retail and document analytics jobs written as Spark DataFrame plans.

The package is organised by concern:

* ``sources``    readers, idempotent file loads, exports and table copies
* ``functions``  column expressions (bands, calendar parts, parsing helpers)
* ``operators``  relational, aggregate, change-set, quality and dashboard operators
* ``streaming``  incremental (Structured Streaming) refresh jobs
* ``inference``  running caller-supplied models over DataFrames
* ``documents``  file routing, parsing and text assembly
* ``retrieval``  embeddings, similarity search and grounded answers
* ``evaluation`` scoring logged assistant responses
* ``ml``         feature tables, splits and MLlib training
* ``plans``      the named jobs: each takes ``(spark, data_dir)`` and returns a DataFrame
"""

from tablewright.session import configure, load, scratch_path

__all__ = ["configure", "load", "scratch_path"]
