"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operator as a function of DataFrames; ``jobs`` applies
them to a folder of tables. Nothing outside this package imports it.

* ``digest``      quartile bucket fingerprints and their likeness
* ``mixing``      mixing sources to target weights by weighted fair queueing
* ``language``    language proportions of a document by expectation-maximisation
* ``transcripts`` roles of transcript lines by a hidden Markov model
* ``simhash``     near-duplicate groups by bit distance of fingerprints
* ``neighbours``  nearest vectors by multiprobe p-stable hashing
* ``packing``     best-fit packing of documents into fixed-length sequences
* ``archive``     WARC writing, its two-level capture index and lookups
* ``article``     main text of a web page by composite text density
* ``tokens``      token ids and counts of whole texts, however long
* ``trie``        the prefix trie of conversations, with subtree totals by tree contraction
* ``interactions`` what filters remove in every order, from tables of failing ids
* ``toxicity``    a convolutional classifier of toxic texts, with thresholds by language
"""
