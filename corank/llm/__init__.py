"""Operations of a training-data pipeline over document tables.

Every operator takes DataFrames with the columns ``doc_id`` and ``text`` (extra
columns are allowed and ignored unless a function says otherwise).
"""

import sys

from pyspark import cloudpickle

# Tasks carry the code of this package with them, so executors need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
