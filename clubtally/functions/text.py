"""Name normalization for case- and whitespace-insensitive matching."""

import re
import unicodedata

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    col,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_replace,
    trim,
    when,
)

# The characters with Unicode's White_Space property.
WHITE_SPACE = re.compile(
    r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+"
)


def name_key(name_col: str) -> Column:
    """Normalize a name to lowercase NFC, trimming and collapsing whitespace; null if empty.

    Spark has no Unicode normalization, so non-ASCII names go through an Arrow UDF. The UDF is
    nested so that it is serialized with the task and executors don't need the package installed.
    """

    @arrow_udf("string")
    def normalize(names: pa.Array) -> pa.Array:
        nfc_names = (
            unicodedata.normalize("NFC", text) for text in names.drop_null().to_pylist()
        )
        keys = [WHITE_SPACE.sub(" ", text.lower()) for text in nfc_names]
        return pc.replace_with_mask(names, names.is_valid(), pa.array(keys, names.type))

    is_ascii = octet_length(name_col) == length(name_col)
    ascii_key = regexp_replace(lower(name_col), r"[\t-\r ]+", " ")
    key = when(is_ascii, ascii_key).otherwise(normalize(when(~is_ascii, col(name_col))))
    return nullif(trim(key), lit(""))
