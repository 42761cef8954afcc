"""Operators that turn a raw text corpus into training data for language models.

``language_id``, ``toxicity``, ``cross_entropy`` and ``decontamination`` score documents; ``simhash`` and
``spot_signatures`` detect near-duplicates; ``hard_negatives`` mines training triples; ``packing``, ``sharding``,
``chat``, ``token_files`` and ``warc`` format the data; ``merkle`` verifies its integrity. ``jobs`` applies them to
whole tables. Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
