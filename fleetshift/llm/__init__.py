"""Operators that prepare a text corpus for language-model training.

Each module holds one operator over Spark DataFrames; ``queries`` applies
them to the tables of a source folder.  Nothing outside this subpackage
imports it.
"""
