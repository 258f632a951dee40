"""Array kernels that run on the executors and process the batches Spark passes to each task.

These modules are pickled by value and shipped with the task, so the executors do not need this
package installed. To preserve that, they must import only each other and third-party libraries.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
