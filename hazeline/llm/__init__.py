"""Prepare text corpora for language-model training: scans, filters, deduplication and tokenization.

Operators read only the ``doc_id`` (bigint) and ``text`` columns of the input DataFrame, so extra columns never
collide with their internal ones. Nothing else in the library depends on this package.
"""
