"""Text preprocessing for LLM training: filtering, scanning, deduplication and formatting.

The rest of the library does not import this package. ``queries`` applies each operator to a
directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
