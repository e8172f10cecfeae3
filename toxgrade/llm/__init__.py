"""Preparation of language-model training text: deduplication, decontamination, filters, mixing."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with each job, so only the driver needs it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
