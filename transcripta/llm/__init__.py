"""Preparing text corpora for language-model training: filter, de-duplicate, encode, pack and shard."""
