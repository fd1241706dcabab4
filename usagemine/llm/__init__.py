"""Preparation of text corpora for training language models.

Operators take a ``documents`` table (``doc_id``, ``text`` and any other columns)
or a ``pages`` table (``page_id``, ``url``, ``html``) and return DataFrames:

``exact_dedup``      equal texts, with frequent digests resolved before the shuffle
``simhash``          near copies by fingerprints within a few bits of each other
``personal_data``    spans of personal data, by labelers whose reliability is estimated
``toxicity``         a recurrent network over words and their characters
``quality``          base rules and a likelihood ratio against trusted texts
``ngram_model``      log-probabilities from a backoff automaton
``html_text``        main text of web pages, by a recurrent block labeller
``byte_bpe``         byte-level BPE ids and their decoding
``harmonic_packing`` token sequences filled by length class
``best_fit``         token sequences filled by best fit, as binary matrix rows

``queries`` holds one job ``job(spark, data_dir)`` per operator.
"""
