"""Preparation of text corpora for language models: deduplication, filtering, masking, mixing and encoding.

Every operator takes DataFrames with the columns of a documents table
(``doc_id, text, lang, source, n_chars``) and returns a DataFrame.  ``jobs``
holds one job per operator over a folder of tables.
"""
