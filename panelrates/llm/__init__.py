"""Preparation of text for language-model training: cleaning, matching, mixing, sharding, formatting."""
