"""LLM training data preparation: extraction, filtering, deduplication and tokenization.

Nothing else in the library depends on this package. It is the only part that runs Python on the
executors. Its code is pickled by value and shipped with the tasks, so executors need the
third-party dependencies installed but not footfall itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
