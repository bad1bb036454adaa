"""Operators that turn a raw text corpus into training data for language models.

Each module implements one operator and documents how it handles nulls, empty texts, ties and
duplicate rows. ``queries`` applies the operators to the corpus tables. The rest of the library
never imports these modules.
"""
