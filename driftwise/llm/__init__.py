"""Preparation of text corpora for language-model training, at corpus scale.

One module per operator; each takes and returns DataFrames. Shared parts:

* ``text_arrays``  whole texts of an Arrow batch as byte arrays: words, rolling hashes
* ``components``   connected components of a link table, by contraction
* ``workspace``    intermediate tables under the shared checkpoint folder

Every operator reads whole texts and all rows. A null text counts as empty.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle

# Functions that run in tasks travel with their code, so executors need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
