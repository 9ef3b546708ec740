"""Operators that prepare text for language-model training.

Each module holds one operator over plain DataFrames; :mod:`snapstar.llm.jobs`
applies them to whole tables.
"""
