"""Operations that turn raw documents and pages into training data.

Functions that run inside Python tasks travel with the job, so executors need
no installed copy of this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
