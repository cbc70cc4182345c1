"""LLM training data preparation: crawl record processing, filtering, deduplication, tokenization and sharding.

Operators take a DataFrame with a `text` column, plus `doc_id` when they compare documents with each other.
`queries` applies them to a directory of tables. Nothing else in the library depends on this package.
"""
