"""Operators that prepare training data for language models.

Nothing else in the library imports this subpackage. Each operator documents how it handles nulls,
empty values and ties, and all follow these rules:

* Texts are never truncated. An empty input produces an empty result.
* Only the specified input columns are read, so other columns may have any name.
* Operators that compare or join rows by id drop rows with a null id and deduplicate by id
  (``layout.deduplicate_by_id``). The others produce a result for every input row.
* Intermediate results are stored under ``spark.checkpoint.dir``, so they survive executor loss.
"""

import sys

from pyspark import cloudpickle

from millrace import arguments

# Pickle this subpackage by value with the plan, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(arguments)
