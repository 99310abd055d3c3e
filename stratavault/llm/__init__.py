"""Operators for preparing text corpora: deduplication, language ID, decontamination, packing and the like."""
