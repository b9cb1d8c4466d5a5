"""Preparing text corpora for language-model training: one module per operator.

Every operator is a function of DataFrames; ``queries`` applies each to a whole
``documents`` table.  Nothing outside this subpackage imports it.
"""
