"""Text corpus preprocessing for language model training. Nothing else in the library depends on this package.

Document operators read the ``doc_id`` and ``text`` columns. All other columns, regardless of name, are either
ignored or passed through unchanged. Empty input produces an empty result.
"""
