"""Text preprocessing for LLM training: filtering, deduplication, decontamination, archive handling and tokenization.

Document transformations read the `doc_id` and `text` columns. Unless documented otherwise, they return one row per
input row, preserving its columns and adding new ones. An output column replaces an input column of the same name.
"""
