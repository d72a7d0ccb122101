"""Operators that turn raw text into training data for language models.

==================== ===============================================================
``html_extraction``  main content extraction using per-host consensus on DOM paths
``language``         language identification
``quality``          model-based quality scoring
``quality_rules``    outlier detection on text statistics within peer groups
``filter_audit``     filter overlap analysis across all filter orderings
``toxicity``         toxicity scoring
``jaccard_join``     near-duplicate text clustering
``embedding_dedup``  near-duplicate embedding clustering
``suffix_dedup``     removal of byte substrings that occur in an earlier document
``sentence_dedup``   removal of previously seen sentence sequences
``decontamination``  benchmark overlap detection, robust to word substitutions
``collocations``     extraction of the most strongly associated phrases
``packing``          token sequence packing that places similar documents together
==================== ===============================================================

``queries`` applies each operator to a directory of tables. The rest of the library does not depend on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle these modules' functions by value into task closures, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
