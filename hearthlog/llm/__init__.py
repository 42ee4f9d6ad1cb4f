"""Prepare a text corpus for LLM training: extraction, filtering, scoring and tokenization.

The operators are DataFrame transformations that share these conventions:

- Null text is treated as an empty string, and empty input produces empty output.
- A column that an operator adds replaces an input column of the same name.
- Intermediate tables are written to ``spark.checkpoint.dir``, so they survive executor loss.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
