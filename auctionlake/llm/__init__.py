"""Operators that turn a corpus of documents and web pages into training data for language models.

All operators follow these conventions:

- Documents are a DataFrame with `doc_id` and `text` columns. Null text is treated as an empty
  string, and null IDs sort last.
- An operator returns one row per input row, including duplicates, unless it filters or packs.
  It preserves the input columns and adds its own, overwriting any with the same name.
- Texts are never truncated. Empty input produces an empty result with the same schema.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
