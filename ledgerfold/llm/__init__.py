"""Operators that prepare a text corpus for training language models.

Each operator takes a DataFrame of documents with at least ``doc_id`` and ``text``. In addition to
their own documented behavior, all operators follow these rules:

- Reports have one row per input row, so empty input produces an empty report.
- Null text is treated as empty. Null or duplicate ``doc_id`` values are passed through.
- Other columns are ignored regardless of name. Filters and transformations return them unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
