"""Operators that turn a raw text corpus into training data for language models.

Nothing else in ``casework`` depends on this package. Its operators take a DataFrame of documents
with an integer ``doc_id`` and a string ``text``. See ``casework.llm.corpus`` for how they handle
nulls, duplicate IDs and other edge cases.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
