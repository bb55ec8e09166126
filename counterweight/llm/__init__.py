"""Prepare a text corpus for language-model training: extract, classify, deduplicate, decontaminate and tokenize.

Per-document operators are column functions. Cross-document operators take a DataFrame with ``doc_id`` and ``text``
and ignore all other columns, regardless of name. Null text is treated as empty. Documents are always processed in
full, so task memory usage is proportional to the longest document.
"""
