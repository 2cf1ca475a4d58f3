"""Text corpus preprocessing for language model training.

Each operator takes a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and
returns the same rows with result columns added. All operators follow these conventions:

* Null text is treated as empty, and texts are never truncated.
* Other columns pass through, but are overwritten by result columns of the same name.
* Each row is a separate document, even if its ID is null or duplicated. "Earlier" means a smaller
  ``doc_id``; null IDs sort last, and ties are broken deterministically.
* Empty input produces empty output.
* Intermediate results are written to ``spark.checkpoint.dir`` so they survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it ships with tasks and executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
