"""A Spark warehouse and analysis library for daily aerosol optical depth (AOD) from ground sites."""

import sys

from pyspark import cloudpickle

# Serialize this package's functions by value, so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
