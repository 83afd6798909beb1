"""Preparing text corpora for language-model training: sharding, duplicate
removal at several grains, language identification, web archives, benchmark
decontamination, token counting and sequence packing.

Each module holds one operator over DataFrames; ``queries`` applies them to a
data folder.
"""
