"""Preparation of text corpora for language-model training.

Each module holds one operator that takes DataFrames and returns DataFrames:

- ``quality``: gradient-boosted quality scores from document statistics
- ``bpe``: byte-level BPE encoding and decoding in numpy
- ``language``: language identification from text, markup, address and host
- ``token_records``: token ids in checksummed binary record files
- ``chat_tree``: chat formatting that stores shared first turns once
- ``sharding``: balanced shards through virtual slots
- ``near_duplicates``: weighted min-wise sampling with exact verification
- ``packing``: order-preserving packing of documents into training windows
- ``exact_duplicates``: exact duplicates through an extendible-hash index
- ``top_products``: exact top-k inner products
- ``ranked_search``: the best documents for each item, from a K2-treap
- ``collocations``: phrases of words that belong together, by Toivonen's algorithm
- ``text_scoring``: language-model scores by prediction by partial matching

``queries`` applies them to the tables of a data folder.
"""
