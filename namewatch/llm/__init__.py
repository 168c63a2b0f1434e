"""Preparing text for language-model training: sharding, filtering, de-duplication,
decontamination, tokenizing and scoring of document tables.

Each module holds one operator that takes and returns DataFrames;
:mod:`namewatch.llm.queries` applies them to a folder of Parquet tables.
"""
