"""Text preprocessing for language-model training: extraction, filtering, deduplication, scoring and packing.

The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize task code by value, so executors need the third-party dependencies installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
