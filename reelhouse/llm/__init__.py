"""Preparing text corpora for language-model training: cleaning, filtering,
deduplication, mixing, packing and token files, as Spark jobs."""
