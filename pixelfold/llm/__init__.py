"""Prepare text corpora for language-model training: filter, deduplicate, score, tokenize, pack and audit them.

Operators read the ``doc_id`` (integer) and ``text`` columns, plus any others they document. Null text is treated as
empty, and invalid UTF-8 bytes are read as U+FFFD. Texts are always processed in full. All other columns are ignored,
regardless of their names; an operator that adds a column overwrites any existing column with the same name.

Nothing else in pixelfold imports this package.
"""
