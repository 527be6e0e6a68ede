"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, or of web
pages with ``page_id``, ``url`` and ``html``. Reporting operators ignore all other columns.
Operators that filter, repeat or rewrite documents pass them through, regardless of their names.
"""
