"""Text preprocessing for language model training: extraction, filtering, deduplication, mixing and tokenization.

Nothing else in closebell imports this package. Its operators take and return DataFrames, and `jobs` runs them on a
folder of tables. All operators follow these conventions:

- Null text is treated as an empty string, and invalid UTF-8 bytes as U+FFFD.
- Added columns overwrite input columns with the same names. All other columns are unchanged.
- Duplicate rows each produce their own identical result, and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with task closures so it doesn't have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
