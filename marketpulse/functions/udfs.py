"""Hooks for opaque per-row code, kept off the hot path.

Built-in expressions cover every operator of the library; these show the
vectorised forms to use when a caller's mapping cannot be written as one:
a Pandas UDF for one-to-one maps (Arrow batches, not rows) and a Python UDTF
for one-to-many maps, joined laterally.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf, udtf

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@pandas_udf(T.LongType())
def square(values: pd.Series) -> pd.Series:
    """``x * x`` in 64 bits, a batch at a time."""
    v = values.astype("int64")
    return v * v


def map_values(col: Column, fn) -> Column:
    """Apply a vectorised one-to-one function (a Pandas UDF) to ``col``."""
    return fn(col)


class SplitWords:
    """One row per token of a line, split at single spaces after trailing
    spaces are removed (an all-space line gives none, an empty line one empty
    token) — the same rule as the built-in tokenizer."""

    def eval(self, line: str):
        if line is None or (line and line.strip(" ") == ""):
            return
        for pos, word in enumerate(line.rstrip(" ").split(" ")):
            yield pos, word


def flat_map_words(lines):
    """``(line_id, pos, word)`` through the UDTF, joined laterally to each line."""
    split_words = udtf(SplitWords, returnType="pos: int, word: string")
    return lines.lateralJoin(split_words(F.col("value").outer())).select("line_id", "pos", "word")
