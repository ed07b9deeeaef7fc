"""Preparing text for language-model training: cleaning, deduplication, filtering and encoding.

Every module holds one operator over a DataFrame; ``queries`` applies them to the tables
``documents``, ``embeddings``, ``pages``, ``benchmark`` and ``labels`` of a folder.
"""
