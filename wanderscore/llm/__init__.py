"""Text corpus preprocessing for language model training.

Operators take a DataFrame of *documents* (``doc_id``, ``text`` and, for some operators, ``lang``
and ``source``), web *pages* (``page_id``, ``url``, ``html``) or *conversations* (``conv_id``,
``turns``). Extra columns may have any name: operators that score or flag rows ignore them, and
operators that filter rows pass them through unchanged.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
