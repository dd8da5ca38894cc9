"""Operators that turn a text corpus into training data for language models.

Nothing else in the library imports this package. Its operators share these conventions:

- Documents are rows with ``doc_id`` and ``text``. Null text is treated as an empty string.
- Metric functions return ``doc_id`` and their own columns, one row per input row. Filter functions
  preserve the input schema. Other input columns may therefore have any name.
- Rows are keyed by both id and text, so null and duplicate ids are safe, and rows with the same id
  and text get the same result. Empty input produces empty output.
- Intermediate results are written to ``spark.checkpoint.dir``, so they survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Serialize this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
