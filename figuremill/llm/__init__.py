"""Operators that prepare a text corpus for language model training.

Operators take ``docs``, a DataFrame with an integer ``doc_id`` and a string ``text``, and always process
the full text. Null text is treated as empty, and invalid UTF-8 bytes are treated as U+FFFD. Nothing else
in the library depends on this package.
"""
