"""Operators that turn crawled text into training data for language models.

Unless a module says otherwise, ``documents`` is a DataFrame with an integer ``doc_id`` and a string
``text``, and these rules apply to every operator:

- Null text is treated as empty, and input text is never truncated, regardless of length.
- Every input row produces a result, even if it is a duplicate or its ``doc_id`` is null. When
  selecting the smallest id, nulls sort last.
- Other columns are ignored regardless of their names. Operators that return them pass them through
  unchanged, except that a result column replaces an input column of the same name.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and executors need not install it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
