"""Jobs that keep tables current while their input lands."""

import sys

from pyspark import cloudpickle

# Ship the stream's code with each task, so that executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
