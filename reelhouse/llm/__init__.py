"""Operators that prepare a text corpus for training language models.

Code that runs in Python workers is shipped by value, so executors need
numpy, pyarrow and the tokenizer libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
