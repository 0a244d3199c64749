"""Operators that turn a raw corpus into training data for language models.

*Documents* are rows with an integer ``doc_id`` and a ``text``. A *word* is a sequence of characters delimited by
ASCII whitespace. Null text is treated as empty. Texts are never split across tasks, so each must fit in a task's
memory. Nothing else in the library depends on this subpackage.
"""
