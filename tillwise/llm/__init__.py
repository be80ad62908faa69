"""Text corpus preprocessing for language model training.

A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Per-document operators append
their columns without a shuffle, so filtering on those columns needs no join. ``queries`` applies
each operator to a folder of tables. Nothing else in Tillwise depends on this package.
"""
