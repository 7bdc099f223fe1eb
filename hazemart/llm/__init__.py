"""Operators that turn a raw text corpus into training data for language models.

All operators follow these conventions; see each operator's docstring for details:

- Null text is treated as an empty string, and texts are processed in full regardless of length.
- An empty input produces an empty result.
- Output columns overwrite input columns of the same name. All other columns pass through, whatever their names.
"""
