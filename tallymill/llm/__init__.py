"""Text preprocessing for language model training: extraction, filtering, deduplication and tokenization."""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
