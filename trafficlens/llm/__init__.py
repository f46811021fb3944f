"""Preparing text for language-model training, as Spark jobs over a table of documents.

Each module holds one operator and the query that applies it to the
``documents`` (``pages``, ``embeddings``) table of a folder:

* ``language_model``: Kneser-Ney model and text scores
* ``quality_model``: quality classifier learned as a sparse set of rules
* ``byte_pairs``: byte-level BPE ids and back
* ``mixing``: sources mixed to target weights
* ``quality_rules``: threshold rules on text statistics
* ``near_copies``: near duplicates by SimHash fingerprint
* ``warc``: pages archived as sharded WARC files
* ``set_hash``: order-independent document fingerprints
* ``passages``: repeated passages cut out of documents
* ``packing``: groups of documents packed into shards
* ``whitening``: embeddings whitened along their leading components
* ``decontamination``: benchmark passages found in documents
* ``search``: the best documents for each query

A word is a run of characters other than space and U+0009 to U+000D.  A null
text counts as an empty one everywhere.
"""
