"""Operators for preparing language-model training data from document tables.

Each module holds one operator that takes and returns DataFrames;
:mod:`runlens.llm.queries` applies them to a folder of tables.
"""
