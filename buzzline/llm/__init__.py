"""Operators for preparing training text: duplicates, toxicity, quality, secrets,
language-model scores, mixing, packing and vector search over whole corpora."""
