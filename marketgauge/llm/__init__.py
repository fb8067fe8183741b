"""Prepare text for language-model training: filter, deduplicate, redact, tokenize, format and pack it.

Documents are rows with an integer ``doc_id`` and a ``text``. Operators that evaluate each text independently
(quality, PII, periodic runs, toxicity) work row by row. Operators that reference documents by id first apply
``corpus.deduplicate_by_key``. Nothing else in the library imports this package.
"""

from marketgauge.runtime.session import register_pickle_by_value

register_pickle_by_value(__name__)
