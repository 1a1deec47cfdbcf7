"""Operators that turn a corpus of documents into training data for language models.

Each operator takes and returns DataFrames.  ``queries`` binds them to the tables of a
data folder, and ``corpus_pipeline`` at the top of the repository chains five of them.
"""
