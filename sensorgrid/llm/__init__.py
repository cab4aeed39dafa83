"""Operators that turn a raw text corpus into training data for language models.

A documents DataFrame has an integer ``doc_id`` column and a ``text`` column. Every operator follows these rules:

- A null text is treated as empty, and a null ``doc_id`` is treated as a regular id.
- Texts are never truncated, regardless of length.
- Reports have one row per input row, so duplicate input rows produce duplicate report rows.
- Extra columns never affect the result, whatever their names. Reports omit them and filters pass them through.
- An empty DataFrame produces an empty result with the usual schema.
"""
