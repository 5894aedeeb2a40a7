"""Operators that prepare text and embeddings as training data for language models.

Nothing else in Tillroll depends on this subpackage. ``queries`` applies each operator to the tables in a data folder.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors need only the third-party dependencies installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
