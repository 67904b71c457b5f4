"""ticketry: classify helpdesk tickets into a Service -> Category -> Subcategory taxonomy on Spark.

The library is a set of DataFrame-in, DataFrame-out operators:

* ``sources``   read exports, decision files, stored model tables and request feeds;
* ``functions`` column expressions (text cleaning, tokenizing, ordering keys);
* ``operators`` profiling, label audit, preparation, splits, features, training,
  scoring and evaluation building blocks;
* ``plans``     whole jobs composed from operators, each taking a folder of tables;
* ``streaming`` scoring of a request feed with Structured Streaming.
"""

__all__ = ["config"]
