"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames of documents, web pages, embeddings or conversations:

* ``mixing``        -- mix sources to target weights by weighted fair queueing;
* ``simhash``       -- group near-duplicates by SimHash and multi-index hashing;
* ``pseudonyms``    -- replace personal numbers and dates within their format;
* ``language``      -- identify languages by naive Bayes over character n-grams;
* ``substrings``    -- find passages that repeat across documents;
* ``sketches``      -- fingerprint documents with invertible Bloom lookup tables;
* ``secret_scan``   -- find and mask credentials through a trigram index;
* ``quality``       -- rank documents by learned quality;
* ``contamination`` -- find benchmark passages through latent semantic retrieval;
* ``page_text``     -- extract the main text of web pages;
* ``whitening``     -- turn embeddings onto components of variance one;
* ``negatives``     -- mine hard negatives for contrastive training;
* ``chat``          -- format conversations within a budget of tokens.

``queries`` applies them to a folder of tables.
"""
