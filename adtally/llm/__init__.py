"""Operators that turn a raw text corpus into training data for language models.

Nothing else in the library imports this package. All operators follow these conventions:

- Documents have an integer ``doc_id`` and a ``text`` column. Other columns are passed through or
  ignored, as documented per operator. Output columns overwrite input columns of the same name.
- Empty input produces an empty result with the usual schema.
- Intermediate tables are written to ``spark.checkpoint.dir`` so they survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
