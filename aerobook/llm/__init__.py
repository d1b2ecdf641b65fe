"""Preparing text corpora for language-model training: filters, deduplication, decontamination and tokenizing.

Every operator takes and returns DataFrames. Texts are processed whole; work
on one text happens inside Arrow batches, everything that compares texts with
each other is partitioned and shuffled by Spark.
"""

import sys

from pyspark import cloudpickle

# Executors get the functions they run with the job, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
