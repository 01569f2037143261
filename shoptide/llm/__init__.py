"""Text preprocessing for LLM training: extraction, filtering, deduplication and mixing.

Nothing else in the library depends on this package. See its ``README.md`` for the operators, and
:mod:`shoptide.llm.documents` for their shared edge-case handling.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
