"""Operators that prepare a text corpus for training language models. Nothing else in the library depends on them.

Documents have an integer ``doc_id`` and a ``text``; vectors have an integer ``vec_id`` and an ``embedding``. Each
operator reads only the columns it specifies, so additional columns can have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so the package doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
