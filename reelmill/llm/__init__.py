"""Text preprocessing for language model training: extraction, deduplication, mixing and packing.

Operators take and return DataFrames. Document operators expect an integer ``doc_id`` column and a
``text`` column. Unless documented otherwise, words are delimited by ASCII whitespace, and a task's
memory usage scales with its longest text, never with the corpus size.

This package depends on the rest of the library, which never imports it.
"""
