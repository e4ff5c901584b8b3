"""Text corpus preparation for language-model training: scoring, filtering, deduplication and mixing.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text`` and returns one row
per input row, with added columns. All operators follow these rules:

- Other columns pass through unchanged, unless an output column of the same name replaces them.
- Null text is treated as empty, and long texts are never truncated.
- Rows with the same ``doc_id`` and ``text`` count as one document and all get the same result.
- Documents are ordered by ``doc_id``, nulls first. A hash of the text breaks ties.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
