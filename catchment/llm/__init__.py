"""Text preparation for language-model training: filtering, deduplication, counting, mixing and sharding.

Operators take a DataFrame of documents with a ``text`` column, plus a ``doc_id`` if they compare documents.
All other columns pass through unchanged, except that an output column overwrites an input column of the same name.
``jobs`` applies each operator to a data directory. Nothing else in the library depends on this package.
"""
