"""Preparing text corpora for language-model training, one operator per module.

``queries`` applies each operator to a folder of tables.
"""
