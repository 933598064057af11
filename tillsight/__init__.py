"""tillsight: point-of-sale analytics on Spark.

Raw receipt lines become typed, classed tables; on top of them sit hourly trends,
peak-window shares, department and product breakdowns, register deduction rates, a
register regression and market-basket association rules. Every job is a function of
a SparkSession and a tables folder that returns a DataFrame.
"""

__version__ = "0.1.0"

import sys as _sys

# Functions that run in Python workers (pandas UDFs, grouped maps) are shipped with the
# task by value, so executors need not have this package installed.
try:
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError, ValueError):
    pass
