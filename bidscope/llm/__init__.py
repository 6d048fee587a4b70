"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface; ``queries`` applies them
to the tables of a data folder.

Texts are judged whole. A null text counts as empty, and columns other than the id and
the text are never looked at, so clashing names in the input do no harm.
"""
