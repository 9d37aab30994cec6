"""Preparing text and embedding corpora for training language models: de-duplication, language
identification, secret scanning, scoring, mixing, packing and exact vector search."""
