"""Operators that turn raw text, pages and conversations into training data for language models.

Nothing else in the library depends on this subpackage. Task code is pickled by value, so
executors need its third-party dependencies installed but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
