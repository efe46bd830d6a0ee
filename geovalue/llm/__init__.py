"""Text corpus preprocessing for language model training: filtering, deduplication and encoding.

Unless documented otherwise, every operator follows these rules:

- Null text is treated as an empty string, and long text is never truncated.
- Empty input produces an empty result with the usual schema.
- Operators that add columns return one row per input row, including duplicates. Other columns pass
  through unchanged, including nulls. An added column overwrites an existing one of the same name.
- Results do not depend on row order or partitioning.
"""

from geovalue.operators.shipping import register_pickle_by_value

register_pickle_by_value(__name__)
