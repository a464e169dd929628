"""Text corpus preprocessing for language model training.

Operators take and return DataFrames. A document table has an integer `doc_id` column and a `text` column;
any other column is ignored or passed through unchanged, regardless of its name. Nothing else in the library
depends on this package.
"""
