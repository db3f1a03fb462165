"""Operators that turn crawled text into language-model training data.

Functions that run on executors are pickled by value, so a job brings this
package's code along and executors need no installed copy of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
