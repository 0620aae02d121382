"""Preparation of training text: cleaning, near-duplicate removal, mixing and tokenised output.

Every operator takes DataFrames and returns DataFrames; :mod:`catraca.llm.queries` applies them with
production parameters to the tables of a folder.
"""
