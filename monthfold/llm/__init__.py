"""Operators that turn raw documents into training data for language models.

A documents table has an integer ``doc_id`` and a string ``text``. Both are nullable, ids do not have to be
unique, and additional columns may have any name. Multi-pass operators write their intermediate results to
the directory in ``spark.checkpoint.dir``, so losing an executor only requires rerunning its active tasks.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need numpy and pyarrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
