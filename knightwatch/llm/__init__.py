"""Operators for preparing training text: duplicates, language models, quality, languages, tokens, shards.

Nothing else in the library imports this package.
"""
