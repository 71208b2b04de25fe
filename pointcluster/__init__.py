"""pointcluster: staging and k-means clustering of two-dimensional points on Spark.

Arrow kernels of this package run in executor Python workers, which need not
have the package installed, so its functions are shipped by value.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
