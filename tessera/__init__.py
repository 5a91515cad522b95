"""tessera: batch text, graph, sort and log analytics written on the Spark DataFrame API.

Layout:

* ``tessera.sources``   readers for the line formats the jobs consume and the text sinks they write.
* ``tessera.functions`` column expressions (tokenizers, address rules, key ranges) shared by operators.
* ``tessera.operators`` DataFrame -> DataFrame operators; they never create sessions or collect data.
* ``tessera.plans``     end-to-end jobs ``job(spark, data_dir)`` that read the named tables, run
  operators and, where the job writes files, write and read them back.
* ``tessera.streaming`` incremental versions of the counting jobs on Structured Streaming.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions of this package that run inside Arrow batches on executors (block checksums,
# frequent-item summaries) are shipped with the task by value, so executors need numpy and
# pyarrow but not an installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
