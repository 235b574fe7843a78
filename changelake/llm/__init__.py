"""Corpus preparation for language-model training: near-duplicate, personal-data,
decontamination, language, packing and search operators on Spark DataFrames."""
