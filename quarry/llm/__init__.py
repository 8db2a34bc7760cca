"""Preparation of text, web pages and vectors for training language models.

Each module holds one operator; :mod:`quarry.llm.jobs` applies them to whole
tables. Nothing else in the library depends on this subpackage.
"""
