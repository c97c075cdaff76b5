"""Operators that prepare text corpora for training language models.

Each module holds one operator with its own general interface; ``queries``
applies them to the tables of a data folder.  Tasks receive the code of this
package by value, so executors need no copy of it installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
