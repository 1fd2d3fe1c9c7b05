"""Text corpus preparation for LLM training: filtering, deduplication, tokenization and packing.

Every operator takes a DataFrame with a ``text`` column and, for cross-row operations, a bigint
``doc_id``. An operator that adds columns replaces those of the same name and passes all others
through. Nothing else in the library depends on this subpackage.
"""
