"""Operators that turn a text corpus into training data for language models.

Nothing else in the library depends on this package. Its operators follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- Empty input produces an empty result with the usual schema.
- Extra input columns do not affect an operator. On a name collision, the output column overwrites the input column.
- Intermediate tables are stored under ``spark.checkpoint.dir``, so they survive executor loss.
"""
