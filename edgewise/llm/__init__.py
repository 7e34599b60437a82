"""Operators for preparing language-model training text at scale.

Each operator takes a DataFrame of documents (any DataFrame with an id and a
text column) and returns a DataFrame; :mod:`edgewise.llm.reports` applies them
to the tables of a data folder.
"""
