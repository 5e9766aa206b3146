"""tidemark: market-data ELT and analytics as Spark DataFrame jobs.

The package turns landed vendor data (daily price bars, quote API payloads,
ticker histories, session extracts, a movie catalogue and a vector upsert log)
into maintained tables, indicator models, data-quality reports, forecasts and
similarity-search results.  Every operator is a ``DataFrame -> DataFrame``
function, so it composes with ``df.transform`` and lets Catalyst plan the work.

Layout:

* ``functions``  column expressions (dates, symbol lists, text, vectors, numbers)
* ``operators``  DataFrame operators (cleaning, upserts, indicators, checks,
  history, forecasting, documents, search)
* ``sources``    readers and writers for the landed tables and CSV extracts
* ``plans``      the jobs that chain operators over a folder of tables
* ``streaming``  Structured Streaming versions of the incremental jobs
"""

import sys

__version__ = "0.1.0"

# Functions that run in Python workers (pandas UDFs, mapInPandas scorers) are
# shipped by value, so executors need not have this package installed.
try:
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])
except (ImportError, AttributeError):
    pass
