"""Text corpus preparation for language-model training.

Each operator module transforms DataFrames into DataFrames or files, and ``jobs`` runs the
operators on a directory of tables. Nothing else in the library depends on this package.

A documents table has an integer ``doc_id`` column and a ``text`` column. Unless an operator states otherwise:

- null text is treated as empty, and text is never truncated;
- every row is a document, even if its id is null or duplicated;
- an empty input produces an empty result with the usual schema;
- extra columns may have any name. When an operator passes them through, an output column overwrites any
  input column of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
