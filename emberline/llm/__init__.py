"""Operators for preparing language-model training data.

Each module holds one operator with a general interface; ``jobs`` applies them to a
folder of tables.  Nothing outside this subpackage imports it.
"""
