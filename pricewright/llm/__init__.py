"""Text preparation for language-model training: extraction, filtering, deduplication and mixing.

Document operators take a DataFrame with an integer `doc_id` and a string `text`. Either may be null
and rows may be duplicated; each operator documents how it handles these cases. Nothing else in the
library imports this package.
"""

import sys

from pyspark import cloudpickle

# Serialize the array code with each task, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
