"""Operators that prepare text corpora for training language models.

A document table has `doc_id` (bigint) and `text` columns, and may have others. Unless documented otherwise:

- every row is treated as a document and produces a result, even if its ID is null or duplicated;
- null text is treated as an empty string, and text is never truncated;
- empty input produces an empty result with the usual schema;
- other columns are passed through, but an output column overwrites an input column of the same name.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's functions by value into task closures, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
