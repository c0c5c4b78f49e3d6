"""Corpus preparation for language model training: scoring, deduplication, redaction, tokenization and sharding.

Documents are rows with an integer ``doc_id`` and a ``text``. Nothing else in the library depends on this subpackage.
"""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
