"""Preparation of text corpora for language-model training.

Every operator takes and returns DataFrames: quality rules, chat formatting, WARC archives,
repeated passages, periodic runs, benchmark leaks, language, secrets, personal data, near
duplicates, byte-level BPE, SentencePiece and vector codes.  ``queries`` applies each of them to a folder of tables.
"""
