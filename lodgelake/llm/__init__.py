"""Preparing text corpora for language-model training.

Licence scans, mixture packing, substring and near-duplicate removal, chat
formatting, vector search, tokenizer encoding and quality classification. Each
module holds one operator on DataFrames and a thin job of (spark, tables_dir)
that applies it to a whole table.
"""

import sys

from pyspark import cloudpickle

# Functions travel to the executors whole, so that these need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
