"""fleetspark: Spark-native analytics of fleet GPS pings.

Operators are plain ``DataFrame -> DataFrame`` functions (``fleetspark.operators``)
built from column expressions (``fleetspark.functions``); jobs in
``fleetspark.plans`` read tables (``fleetspark.sources``), chain operators and
write stage tables.
"""

import sys as _sys

__version__ = "0.3.0"

# The few steps that run in Python on executors (jump filter, dwell
# clustering, label formatting) are shipped by value, so executors do not
# need this package installed.
try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except Exception:  # older cloudpickle without by-value registration
    pass
