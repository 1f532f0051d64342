"""Operators that prepare text corpora for training language models.

Each module holds one operator and the report built on it:

* ``chat``: reply trees formatted as conversations with loss spans
* ``spots``: document fingerprints from chains of words behind common words
* ``html_text``: main text of web pages by belief propagation over the page tree
* ``bpe``: byte-level BPE encoding and decoding
* ``shingle_join``: exact near-duplicate classes by n-gram Jaccard similarity
* ``lm``: language-model scores from a compact n-gram trie
* ``language``: language proportions by mixture inference
* ``line_runs``: removal of lines that many documents share
* ``licenses``: license notices found in text windows
* ``contamination``: benchmark passages found in documents, also reordered ones
* ``digest_runs``: exact duplicates from a tree of merged digest runs
* ``filter_audit``: what text filters remove in every order they can run
* ``vector_codes``: short codes for vectors from exact codebooks

``tables`` and ``words`` hold what several of them use.
"""
