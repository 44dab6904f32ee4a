"""rivulet: access-log analytics and stream-processing jobs written on Spark.

The library is a set of ``DataFrame -> DataFrame`` functions (``functions``,
``operators``), readers and writers (``sources``, ``sinks``), Structured
Streaming jobs (``streaming``) and the analytics jobs built from them
(``plans``).  Every job reads its inputs through ``rivulet.tables`` and lets
Catalyst plan the work.
"""

__all__ = ["session", "tables"]
