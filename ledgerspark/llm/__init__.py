"""Operations on text corpora for training language models.

Each module holds one operation on a table of documents or conversations:

* ``bpe`` - byte-pair encoding and decoding.
* ``near_duplicates`` - groups of documents whose word shingles overlap.
* ``language_model`` - n-gram model and log probability of every document.
* ``toxicity`` - patterns of abusive clauses, weighted from labelled documents.
* ``fingerprints`` - sketches that tell how much two texts share.
* ``packing`` - token sequences of a fixed length with little padding.
* ``quality`` - rules on text, kept as bits and judged by versioned policies.
* ``sharding`` - shards of bounded size by hash prefix.
* ``language`` - language of a text by how well it compresses.
* ``chat`` - training windows of conversations with loss masks.
* ``contamination`` - passages of benchmark items inside documents.
* ``vector_codes`` - short codes of vectors from fitted codebooks.
* ``turn_repair`` - cheapest repair of conversations with faulty turns.

``text_blocks`` and ``components`` are shared helpers; ``queries`` runs the
operations over a folder of tables.
"""
