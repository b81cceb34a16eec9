"""Preparing text corpora for language-model training.

Each module holds one operation on a table of documents (``doc_id``, ``text``,
``source``, ``lang``): fingerprints, language-model scores, packing into training
sequences, duplicate lines and passages, quality rules, near duplicates, source
mixing, language spans and web archives.  ``jobs`` runs them over a dataset folder.

A word is a run of characters other than the six ASCII blanks everywhere here.
"""
