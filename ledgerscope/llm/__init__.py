"""Text corpus preprocessing for language model training.

Each document is a row with an integer `doc_id` and a `text`. Unless an operator states otherwise,
null text is treated as empty, null or duplicate `doc_id` values get no special handling, empty
input produces empty output, and extra columns are ignored regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle the package by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
