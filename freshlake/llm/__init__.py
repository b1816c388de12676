"""Preparation of text for language-model training: quality rules, toxicity scores, secret
scans, near-duplicate removal, source mixing, tokenisation and chat formatting."""
