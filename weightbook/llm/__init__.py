"""Operators that turn a web crawl into LLM training data. The rest of the library does not depend on them."""

import sys

from pyspark import cloudpickle

# Pickle executor code by value so that it ships with each task and the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
