"""Text preprocessing for language model training, from crawled pages to packed token sequences.

No other part of the library imports this package. Its operators take a DataFrame with ``doc_id`` and ``text``
(or ``page_id``, ``url`` and ``html``). Operators that annotate rows overwrite columns named like their outputs and
preserve all others. Null text is treated as an empty string, and empty input produces empty output.
"""
