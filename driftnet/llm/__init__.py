"""Preparation of language-model training data: filters, duplicates, mixing, token counts and packing."""
