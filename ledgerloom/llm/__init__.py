"""Preparing text corpora for language-model training.

Each module holds one operator that works on a table of documents
(``doc_id`` long, ``text`` string and any further columns);
``corpus_jobs`` applies them to a stored corpus.
"""
