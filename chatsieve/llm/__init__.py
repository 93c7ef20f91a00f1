"""Prepare text corpora for model training: filter, deduplicate, mix, pack and archive.

Unless an operator states otherwise, documents are rows with an integer ``doc_id`` and a ``text``.
Null text is treated as empty. Other columns pass through regardless of name, except that an
operator's output columns overwrite input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's code by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
