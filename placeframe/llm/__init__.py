"""Jobs that prepare text corpora for training language models.

Each module holds one operator on a table of documents or web pages:
near-duplicates, source mixing, repeated passages, language, toxicity, line
quality, benchmark contamination, site quality, secrets, page text, token
alignment, nearest vectors and diverging sources.
``queries`` applies them to the tables of a folder.

Functions that run inside tasks travel with the task, so executors need
NumPy, PyArrow and xxhash but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
