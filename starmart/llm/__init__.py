"""Preparation of text corpora for language-model training: cleaning, de-duplication, mixing, packing.

Nothing else in the library imports this subpackage.
"""
