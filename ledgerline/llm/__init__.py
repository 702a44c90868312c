"""Preparing text corpora for training language models: cleaning, de-duplication, scoring, mixing and token files.

Each module holds one operator that takes and returns DataFrames;
:mod:`ledgerline.llm.queries` applies them to a folder of corpus tables
(``documents``, ``benchmark``, ``labels``, ``embeddings``, ``pages``).
"""
