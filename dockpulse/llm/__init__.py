"""Text corpus preprocessing for language model training.

Operators read only their documented input columns, so extra columns never collide with computed
ones. Unless documented otherwise, null text is treated as empty, each input row produces one output
row, and empty input produces empty output. Results include the ``key`` from
:func:`dockpulse.llm.corpus.row_key`, which is used to join them back to the documents.
"""
