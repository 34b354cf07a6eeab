"""Preparing text corpora for language-model training: filtering, deduplication, conversion and tokenising.

Unless documented otherwise, operators take a DataFrame with ``doc_id`` and ``text`` columns, and handle nulls and
duplicate ids as described in ``corpus.deduplicate_by_doc_id``. They read only their documented columns, so extra
columns never cause name collisions. Empty input produces an empty result.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that this package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
