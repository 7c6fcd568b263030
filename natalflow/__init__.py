"""natalflow: land, decode, clean, validate and publish births workbooks on Spark.

Functions used inside Spark tasks (pandas UDFs, the workbook decoder) are
pickled by value, so executors need no installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["__version__"]
__version__ = "0.1.0"
