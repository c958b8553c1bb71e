"""Text corpus preprocessing for language model training: filtering, deduplication, tokenization and sharding.

Nothing else in the library imports this subpackage. See `README.md` in this directory for details on each operator.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors don't need this subpackage installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
