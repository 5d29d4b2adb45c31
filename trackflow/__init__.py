"""trackflow: Spark jobs that build, enrich, classify and publish a music-track catalogue.

The library is a set of DataFrame-in, DataFrame-out operators (``operators``), readers and
writers (``sources``), column-expression helpers (``functions``), the daily jobs and reports
composed from them (``plans``) and their Structured Streaming counterparts (``streaming``).
"""

__version__ = "0.1.0"

import sys

from pyspark import cloudpickle

# Functions that run in Python workers carry their code along, so workers need no installed copy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
