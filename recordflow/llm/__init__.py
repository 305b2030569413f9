"""Preparing text corpora for language-model training.

Each module holds one operator over DataFrames: language identification,
exact and near de-duplication, quality rules and ranking, toxicity, main text
of web pages, source mixing, chat formatting and sequence packing.
``jobs`` runs them over the stored tables of a data folder.
"""
