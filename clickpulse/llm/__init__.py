"""Operators that prepare text corpora for training language models.

Each module holds one operator: a function from DataFrames to DataFrames with
its own parameters, and a thin query over the ``documents`` table of an archive
folder. Documents have the columns ``doc_id, text, lang, source, n_chars``;
operators read only the ones they name, so other columns may be missing,
repeated or null.
"""

import sys

from pyspark import cloudpickle

# Functions that run in executors travel with their code, so the library need
# only be installed where the job is started.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
