"""Preparing text corpora for language models: filters, deduplication, mixing, packing.

Every module holds one operator on a DataFrame of documents; ``queries`` applies
each of them to a stored ``documents`` table.  Operators read only the columns
they are told to, so further columns may have any name.
"""
