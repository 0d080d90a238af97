"""Preparation of text corpora for language-model training, as Spark operators.

Each module holds one operator with its own interface; ``queries`` applies them
to the tables of a folder. Nothing outside this subpackage imports it.
"""
