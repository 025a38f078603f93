"""Operators that prepare a text corpus for training language models.

A corpus is a DataFrame with `doc_id` and `text` columns. Unless documented otherwise:

- null text is treated as an empty string, and text is never truncated;
- words are delimited by ASCII whitespace (spaces, tabs, line breaks and form feeds);
- every row is a document, even if its id is null or duplicated;
- other columns pass through, but an output column overwrites an input column of the same name;
- an empty corpus produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
