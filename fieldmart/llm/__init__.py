"""Operators that prepare a text corpus for training language models.

A documents table has an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- Each row is a separate document, even if its id is null or the entire row is duplicated.
- Null text is treated as empty, and invalid UTF-8 bytes are treated as U+FFFD.
- Texts are processed in full, without truncation.
- The output is the input plus new columns. A new column overwrites an input column of the same
  name; all other columns pass through unchanged, regardless of their names.
- Empty input produces an empty result with the usual output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
