"""Generative models for tabular data, fitted in full passes over the data and sampled in parallel.

The models operate on *training tables* with the columns ``model_id``, ``row_seed`` (a hash of the row ID) and
``cells`` (an array of doubles, null where missing). ``synthesizer.Synthesizer`` wraps them to support typed columns.
"""
