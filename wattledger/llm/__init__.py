"""Text corpus preparation for language model training: filtering, deduplication and packing.

The operators take DataFrames with an integer `doc_id` and a `text` column. Those that add columns
preserve all input rows and columns, except that a new column replaces one with the same name.
Nothing else in the library depends on this package.
"""
