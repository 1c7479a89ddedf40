"""Preparation of text corpora for language-model training.

Each module holds one operator with its own general interface, and the
report job that applies it to the ``documents`` or ``embeddings`` table:

* ``substring_dedup`` -- repeated byte strings by suffix order.
* ``token_counts``    -- token counts kept in a digest cache.
* ``jaccard_join``    -- near-duplicate documents by shingle sets.
* ``vector_dedup``    -- near-duplicate vectors by quantised tile products.
* ``toxicity``        -- toxic documents and the sentences that make them so.
* ``decontaminate``   -- passages of benchmark items inside documents.
* ``line_dedup``      -- lines that many documents share.
* ``quality``         -- quality scores from document statistics.
* ``sharding``        -- stable assignment of rows to weighted shards.
* ``packing``         -- token sequences of fixed length with little padding.
* ``lm_scoring``      -- log probabilities of texts by an n-gram model.
* ``centroid_clusters`` -- vectors clustered around centroids, in integers.
* ``lexical_search``  -- the documents that match each query best.

Operators take a DataFrame and column names and read nothing else of it, so
further columns never clash with theirs.
"""
