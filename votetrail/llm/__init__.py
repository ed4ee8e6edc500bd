"""Operators for preparing language-model training data, and jobs over the text tables.

Each module holds one operator with a general interface; ``queries`` applies
them to whole tables.  Nothing else in the library imports this subpackage.
"""
