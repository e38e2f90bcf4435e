"""Operators that prepare a text corpus for training a language model.

Each takes a DataFrame with an integer ``doc_id`` and a ``text`` column, and follows these rules:

- Null text is treated as an empty string, and text is never truncated on read.
- IDs need not be unique. Null IDs sort last.
- Other columns pass through, unless overwritten by an output column of the same name.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
