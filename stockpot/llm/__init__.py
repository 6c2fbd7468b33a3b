"""Text corpus preprocessing for language model training: filtering, deduplication, redaction, counting and packing.

Documents are rows with an integer `doc_id` and a `text` column. There are two kinds of operators:

- Per-document operators return one row per input row. They pass through the columns listed in `keep`, so null and
  duplicate ids do not affect them. A result column replaces a passthrough column of the same name.
- Cross-document operators first apply `corpus.deduplicate_by_id` and return one row per id.

All other input columns are ignored, regardless of name.
"""

from stockpot.runtime import register_pickle_by_value

register_pickle_by_value(__name__)
