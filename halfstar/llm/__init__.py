"""Text preparation for language-model training: filter, deduplicate, mine, tokenize, pack and shard.

Text operators take a DataFrame with an integer ``doc_id`` and a ``text`` column, and all follow these rules:

* Texts are processed in full regardless of length, and null text is treated as an empty string.
* Other columns pass through unchanged, unless an output column of the same name overwrites them.
* A null ``doc_id`` sorts first, unless the operator documents otherwise.
* Empty input gives an empty result with the usual output schema.
"""
