"""Operators that turn a corpus of documents into training data.

Each module holds one operator with its own general interface; ``queries``
applies them, with production settings, to a folder of tables.
"""
