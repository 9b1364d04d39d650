"""Preparing text corpora for language-model training, as Spark jobs.

Each module holds one operation with its own general interface; ``jobs`` applies them to
the tables of a data folder.

* ``warc``          -- web archives written and read as chunked record rows
* ``decontaminate`` -- benchmark passages found in training text (BM25 with block-max WAND)
* ``substrings``    -- long word sequences repeated across documents (k-mer paths)
* ``toxicity``      -- weighted lexicon matched by Aho-Corasick on folded text
* ``fingerprints``  -- consistent weighted sampling of word counts
* ``packing``       -- token sequences packed by bounded-space best fit
* ``near_copies``   -- near-duplicate groups by fast similarity sketching
* ``personal``      -- personal data, with patterns learned from the contexts of known ones
* ``quality``       -- attention-based multiple-instance quality model
* ``credentials``   -- secrets, confirmed by decoding their structure

Every operation treats a null text as an empty one, reads only the columns it is told to
use, and gives repeated rows the same result each.
"""
