"""Preparing text corpora for language-model training: packing, scans, deduplication, scoring and cleaning."""
