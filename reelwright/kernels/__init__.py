"""Matrix kernels that run on executors, over blocks that Spark has partitioned and shuffled."""

import sys

from pyspark import cloudpickle

# Pickle these functions by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
