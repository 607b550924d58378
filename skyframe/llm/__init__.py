"""Spark jobs that turn a raw text corpus into training data for language models.

Operators take a DataFrame with an integer ``doc_id`` and ``text``, and most return it with columns added. New columns
overwrite existing ones of the same name; all others pass through. Nothing else in the library imports this package.
"""
