"""Text corpus preprocessing for language-model training: filtering, deduplication and encoding.

Operators take a DataFrame of documents and the names of its id and text columns. Unless documented
otherwise, they all follow these conventions:

* Null text is treated as an empty string, and text is never truncated.
* Each input row produces one output row, so empty input produces empty output.
* Rows with the same id and text are treated as one document and get the same result.
* Other columns pass through, but a column with the same name as an output column is overwritten.
"""
