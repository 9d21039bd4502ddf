"""Operators that turn a text corpus into training data for a language model.

Unless documented otherwise, each operator takes a DataFrame with an integer ``doc_id`` and a ``text`` column, and:

- treats null text as an empty string and passes a null ``doc_id`` through;
- returns a separate result for each duplicate row, and an empty result for empty input;
- ignores all other columns regardless of name, or passes them through unchanged if it returns the input documents;
- processes each text without truncation in a single task, which needs 3 to 13 times the text's size in memory.
"""
