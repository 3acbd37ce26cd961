"""Preparing text corpora for language-model training: scoring, deduplicating, scanning,
mixing, archiving and tokenising documents as Spark jobs."""
