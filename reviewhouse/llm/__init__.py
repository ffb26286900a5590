"""Preparing training text for language models: filters, dedup, search, tokens, packing."""
