"""Operators that prepare a text corpus for language-model training.

Each takes a DataFrame with an integer `doc_id` and a string `text`. See `rookwork.llm.corpus` for how nulls,
duplicate rows and extra columns are handled. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so its code ships with each task and does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
