"""Operators that prepare text for training language models.

Each module holds one operator with a general interface on DataFrames; ``queries`` applies
them to the tables ``documents``, ``pages``, ``embeddings`` and ``labels`` of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions sent to executors travel with their code, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
