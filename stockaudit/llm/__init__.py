"""Operators that turn crawled pages, documents and conversations into training data.

Nothing else in the library depends on this subpackage. Its operators share these conventions:

* Null text is treated as an empty string, and text is never truncated.
* Row-wise operators return all input rows, including duplicates, with their results as additional
  columns. These overwrite input columns of the same name.
* All other operators read only their documented columns, so extra columns cannot cause name collisions.
* Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
