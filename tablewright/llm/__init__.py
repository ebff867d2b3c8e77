"""Preparing large text corpora for language-model training.

Each module holds one operator over a table of documents (or web pages) and
the named job that runs it over a stored table:

* ``language``       language of a text from bit-sliced n-gram filters
* ``quality``        text quality from compression against two dictionaries
* ``toxicity``       toxicity from a sparse online logistic regression
* ``fingerprints``   compact set fingerprints that estimate overlap of texts
* ``simhash``        groups of near-identical texts within a bit distance
* ``minhash``        groups of texts that share most of their word shingles
* ``periods``        passages that repeat themselves within a text
* ``phrases``        phrases whose words occur together more than by chance
* ``benchmarks``     passages of evaluation sets found in documents
* ``packing``        fixed-length token sequences with little padding
* ``sharding``       contiguous shards of nearly equal size
* ``urls``           allow / block verdicts for page addresses
* ``warc``           sharded web archives, written and read back
"""
