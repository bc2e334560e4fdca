"""Text preprocessing for LLM training: filtering, deduplication, scoring and tokenisation.

Documents are rows with an integer `doc_id` and a `text` column. Every operator accepts an empty
DataFrame and returns an empty result with its usual output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors need NumPy and Arrow installed, but not the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
