"""Prepare a text corpus for training language models. Nothing else in `tieout` depends on this package.

Documents have `doc_id` (an integer) and `text`, plus `lang` or `source` where an operator requires them. Pages have
`page_id`, `url` and `html`. Embeddings have `vec_id` and `embedding`. Unless documented otherwise, all operators
handle edge cases the same way:

- Null text is treated as an empty string, and text is never truncated.
- Ids may be null or duplicated. Rows with the same id and text each produce their own output row with the same
  result, except in operators that deduplicate or replicate rows.
- Empty input produces an empty result with the usual schema.
- Extra columns are never read, regardless of their names. Operators that return whole rows pass them through,
  except that an output column overwrites an input column of the same name.
"""
