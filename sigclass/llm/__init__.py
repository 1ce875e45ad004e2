"""Preparing text corpora for language-model training: duplicate and benchmark
removal, quality scores, credential and licence scans, archives, search and
packing. Each operator has a module; ``jobs`` applies them to a data folder."""
