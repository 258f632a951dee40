"""Dense linear algebra kernels that run on record batches inside Spark tasks.

These modules are pickled by value and shipped with each task, so executors need NumPy and PyArrow
but not this package. To preserve that, they must not import any ``orderloom`` module outside
``kernels``.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
