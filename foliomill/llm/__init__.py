"""Text corpus preprocessing for language model training.

Covers filtering (``quality_rules``, ``quality_ranker``, ``urls``, ``licenses``), deduplication and
decontamination (``jaccard``, ``decontamination``), and conversion to training input (``chat``,
``bpe``, ``token_files``, ``sharding``). Nothing else in the library depends on this package.
"""
