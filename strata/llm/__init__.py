"""Preparing text corpora for language-model training.

Cleaning, de-duplicating, scoring, mixing and tokenising documents.  Every
module works on DataFrames with at least ``doc_id`` and ``text``; extra columns
are allowed under any name.  ``strata.llm.jobs`` applies the operators to the
tables in a folder.
"""

import sys

from pyspark import cloudpickle

# Tasks get this package's functions by value, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
