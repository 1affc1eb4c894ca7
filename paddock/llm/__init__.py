"""Operators for preparing text corpora: scans, language identification, scoring,
decontamination, sharding, deduplication, tokenization and cleaning.

Every operator takes a DataFrame with an id and a text column and reads no other
column, so extra columns never clash with what it computes.
"""
