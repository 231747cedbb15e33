"""Running a small Python helper on every text of a column, fed by Arrow batches."""

from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# Results go back to Arrow after so many texts, so that few Python objects are alive at a time.
TEXTS_PER_SLICE = 256


def map_texts(
    text: Column | str, make_helper: Callable[[], Callable[[str], Any]], returns: str
) -> Column:
    """Apply a helper, which each task makes once, to every text. It is given null as the empty text."""
    result_type = DataType.fromDDL(returns)
    arrow_type = to_arrow_type(result_type)

    @arrow_udf(result_type)
    def each_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        helper = make_helper()
        for batch in batches:
            for start in range(0, len(batch), TEXTS_PER_SLICE):
                yield pa.array(
                    [
                        helper(item.as_py() or "")
                        for item in batch.slice(start, TEXTS_PER_SLICE)
                    ],
                    arrow_type,
                )

    return each_text(make_valid_utf8(text))
