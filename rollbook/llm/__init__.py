"""Text corpus preparation for language model training.

Operators take and return DataFrames; ``rollbook.llm.jobs`` runs them on a folder of tables.
Unless documented otherwise, each operator:

- Reads the ``doc_id`` and ``text`` columns, treating null text as an empty string.
- Passes all other columns through, overwriting any that share a name with an output column.
- Gives duplicate rows identical results, and returns an empty result for empty input.
"""
