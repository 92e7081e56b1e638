"""Text corpus preprocessing for LLM training: extraction, filtering, deduplication and packing.

Text operators take a DataFrame with an integer `doc_id` and a string `text`. Unless noted:

- each row is a document, so a repeated row is an exact duplicate;
- null text is treated as an empty string, and long text is never truncated;
- empty input produces empty output;
- other columns pass through, unless overwritten by an output column of the same name.

Operators may scan their input more than once, so it must not change between scans.
Nothing else in clickmill depends on this package.
"""
