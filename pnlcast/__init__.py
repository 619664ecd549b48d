"""pnlcast: daily P&L mart, its upkeep, and forecasts of any number of its slices, on Spark."""

import sys

try:
    import cloudpickle
except ImportError:
    from pyspark import cloudpickle

# Functions run in Python workers (the grouped model fit, the name cleaner)
# are shipped by value, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
