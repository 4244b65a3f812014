"""Label, featurise and classify ad bid requests with Spark.

For each request, the library predicts whether it comes from a healthcare professional (HCP)
and, if so, their specialty.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.2.0"

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
