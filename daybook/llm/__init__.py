"""Operators that turn a corpus of documents into training data for a language model.

``licenses``         licence text and notice detection by canonical digest
``quality``          quality rules weighted by a label model
``language``         language identification
``toxicity``         document- and sentence-level toxicity detection
``pii``              PII detection and redaction
``near_duplicates``  near-duplicate document clustering
``substrings``       detection of substrings duplicated from earlier documents
``neighbours``       nearest-neighbour search over embeddings
``mixing``           source resampling to target weights
``tokens``           tokenization and chunking
``packing``          packing of token chunks into sequences

Documents have a 64-bit ``doc_id`` and a ``text`` column. Columns added by an operator replace
input columns of the same name; all other columns pass through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package's task code by value so executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
