"""Preparing web text for language-model training: extraction, filtering, deduplication, tokens, packing."""
