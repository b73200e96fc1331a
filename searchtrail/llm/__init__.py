"""Text corpus preparation for language-model training: filtering, deduplication and tokenization.

Every operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column. The following
rules apply to all operators; see each docstring for operator-specific behaviour:

* Null text is treated as empty. Texts are never truncated, regardless of length.
* Empty input produces an empty result with the usual schema.
* Extra columns are never read, regardless of their names. Reports omit them, and functions that
  return documents pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
