"""Preparation of language-model training text: selection, cleaning, de-duplication, tokens, packing."""
