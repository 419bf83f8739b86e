"""Corpus operators for language-model training data.

Each module holds one operator over a table of documents (or pages) and says
in its docstrings what it returns, odd rows included.  ``jobs`` applies them to
the tables of a folder.
"""

import sys

from pyspark import cloudpickle

# Functions sent to executors carry this subpackage's code with them, so it
# need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
