"""Operators that turn a corpus of documents into training data for language models.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Unless an operator
documents otherwise:

- Null text is treated as empty, and long text is never truncated.
- Every row gets a result, even if its id is null or duplicated.
- Identical rows get identical results.
- Extra columns have no effect, regardless of their names.
- Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that this package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
