"""Row mapping with per-partition set-up and tear-down.

``map_with_lifecycle`` runs ``open()`` once per task, maps each Arrow batch
with the opened resource, and always runs ``close(resource)``, also when the
mapping fails. It is the place for a per-task lookup connection or a model
loaded once per task.
"""

from __future__ import annotations

import sys
from typing import Any, Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

# Ship this module's code with the task, so executors need not have the
# package installed to run the per-partition mapping.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def map_with_lifecycle(df: DataFrame, open_fn: Callable[[], Any],
                       map_fn: Callable[[Any, pd.DataFrame], pd.DataFrame],
                       close_fn: Callable[[Any], None], schema: str) -> DataFrame:
    """Map ``df`` batch by batch with a resource opened once per partition."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = open_fn()
        try:
            for batch in batches:
                yield map_fn(resource, batch)
        finally:
            close_fn(resource)

    return df.mapInPandas(run, schema)


# Level bands of the water-level classifier: upper bounds (exclusive) and names.
LEVEL_BAND_BOUNDS = [0, 20, 50, 100]
LEVEL_BAND_NAMES = ["below_zero", "low", "normal", "high", "flood"]


class LevelClassifier:
    """A per-task lookup resource: band thresholds plus counters of use."""

    def __init__(self):
        import numpy as np
        self._np = np
        self.bounds = np.asarray(LEVEL_BAND_BOUNDS)
        self.names = np.asarray(LEVEL_BAND_NAMES, dtype=object)
        self.rows = 0
        self.closed = False

    def classify(self, levels: pd.Series) -> pd.Series:
        self.rows += len(levels)
        idx = self._np.searchsorted(self.bounds, levels.to_numpy(), side="right")
        return pd.Series(self.names[idx], index=levels.index)

    def close(self):
        self.closed = True


def classify_levels(readings: DataFrame) -> DataFrame:
    """Each reading's level band, using a classifier opened once per task."""

    def apply(clf: LevelClassifier, batch: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({
            "line_no": batch["line_no"], "id": batch["id"], "vc": batch["vc"],
            "level_band": clf.classify(batch["vc"]),
        })

    return map_with_lifecycle(readings.select("line_no", "id", "vc"), LevelClassifier, apply,
                              lambda clf: clf.close(),
                              "line_no bigint, id string, vc int, level_band string")
