"""Operators that prepare text for training language models.

Each module holds one operator over plain tables of documents, web pages or
conversations.  ``jobs`` applies them to a folder of tables.
"""
