"""tidewire: Spark-native ingestion, indexing and retrieval for financial news and filings.

Every public function maps DataFrames to DataFrames so the same logic serves
batch jobs and Structured Streaming queries.  Subpackages:

- ``sources``    readers for landed tables, feeds, fetch logs and message buses
- ``functions``  column expressions (text cleaning, JSON decoding, ids)
- ``operators``  relational building blocks (decode, windows, chunking, index, retrieval)
- ``plans``      end-to-end jobs composed from operators
- ``streaming``  streaming runners (checkpointed file streams, foreachBatch upserts)
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship this package's functions to Python workers by value, so executors need
# no installed copy of it.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
