"""Operators that clean and prepare text corpora for training language models.

Each module holds one operator with a general DataFrame interface;
``jobs`` runs them over the tables ``documents``, ``benchmark``, ``labels``
and ``pages`` of an input folder.
"""
