"""Operators that prepare text and embedding tables for training language models.

Each module holds one operator; ``queries`` applies them to whole tables.
Nothing outside this package imports it.
"""
