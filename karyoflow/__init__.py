"""Copy-number inputs from matched tumor and normal sequencing data, on Apache Spark.

Positions are 0-based and intervals half-open everywhere except in VCF and SAM text. Tables are joined on
normalized contig names, i.e. without a leading ``chr``.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle functions that run in Python workers by value, so executors need numpy, pandas
# and pyarrow but do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
