"""Operators that turn raw web pages, documents and chats into training data for language models.

``extraction``        main text extraction from web pages using tag-path ratios
``language``          language identification using per-language subword probabilities
``quality_rules``     quality filtering with a learned decision list
``quality_model``     quality scoring with a sparse rule ensemble
``likelihood``        text log probability, marginalised over all subword segmentations
``simhash``           near-duplicate clustering using a trie self-join of fingerprints
``decontamination``   benchmark overlap detection with a generalised suffix automaton
``pii``               PII detection with boosted trees over candidate spans
``mixing``            source weighting using min-cost flow and seeded sampling
``tool_calls``        tool call linking and validation, with chats serialised as canonical JSON
``tokens``            BPE encoding and decoding, with each distinct word encoded once
``whitening``         embedding whitening (uncorrelated, unit-variance dimensions) using contour integration
``periodic_runs``     detection of repeating word sequences using a dictionary of basic factors
``queries``           predefined ``(spark, data_dir)`` queries over the corpus tables
``reports``           periodic runs and whitened vectors as flat tables, for audits and run comparisons

Unless documented otherwise, an operator returns its input rows with the results added as columns. A result column
overwrites an input column of the same name, and no other column names collide. Duplicate rows get identical results,
and empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
