"""Preparing text corpora for language-model training: de-duplication, language
identification, quality rules, tokenisation, sharding and sequence packing."""
