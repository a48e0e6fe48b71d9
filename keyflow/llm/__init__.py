"""Preparing text corpora for language-model training, at corpus scale.

Each module holds one operator: a function over DataFrames with its own options,
and beside it the ready-made job over the ``documents`` or ``embeddings`` table.
"""
