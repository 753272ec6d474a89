"""Text preprocessing for language model training: scoring, filtering, deduplication and packing.

Every operator takes documents with an integer ``doc_id`` and a ``text`` column. Scoring operators return one narrow row
per input row. Operators that filter or rewrite preserve the input columns regardless of their names, except that a
column with the same name as a documented output column is overwritten.
"""
