"""Prepare text corpora for language-model training: filtering, deduplication, scoring, tokenising and archiving.

This package shares general helpers with the migration jobs, but no migration job depends on it.

Every operator processes texts of any length without truncation and returns an empty result for empty input. Each
one documents how it handles nulls, ties, duplicate rows and column name collisions.
"""
