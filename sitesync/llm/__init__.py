"""Prepare text for language-model training: format, filter, deduplicate, score, mix and pack.

Nothing else in the library depends on this subpackage.
"""
