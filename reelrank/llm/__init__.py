"""Text corpus preparation for language model training: filter, deduplicate, mix, shard and pack.

Nothing else in the library depends on this subpackage.
"""
