"""Operators that prepare a text corpus for language-model training.

Every operator takes and returns DataFrames.  Heavy per-text work runs on Arrow batches
inside Spark tasks; grouping, joining and counting are Spark's.

* ``toxicity``         lexicon scores over folded text
* ``line_dedup``       repeated lines, found through a sharded minimal perfect hash
* ``near_duplicates``  similarity join on word shingles through parity sketches
* ``decontamination``  benchmark passages, found in a positional index of the corpus
* ``mixing``           temperature-weighted sampling of sources to a token budget
* ``fingerprints``     locally consistent parsing into hierarchical phrase names
* ``repeats``          long byte strings that occur more than once
* ``html_extraction``  main text of pages whose hosts share a template
* ``pii``              personal data: candidate spans scored by boosted trees
* ``secrets``          credentials, confirmed by decoding their structure
* ``licenses``         license notices, found by word grams that vote on diagonals
* ``conversations``    repair of conversations to alternating turns at the least cost
* ``hard_negatives``   similar rows of other labels, from exact packed products
* ``queries``          one ``(spark, tables_dir)`` job per operator
"""

import sys

from pyspark import cloudpickle

# tasks get these functions by value, so executors need no copy of the package
cloudpickle.register_pickle_by_value(sys.modules[__name__])
