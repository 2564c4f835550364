"""Sums of arrays over all rows of a table, for fits that take many passes."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def summed(rows: DataFrame, add: Callable[[pd.DataFrame], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """The sum of ``add(batch)`` over all batches of rows.

    Tasks compute with numpy, so a pass with other numbers needs no newly compiled
    code, and Spark adds the tasks' arrays up.
    """

    def total(batches):
        sums = np.zeros(shape)
        for pdf in batches:
            if len(pdf):
                sums += add(pdf)
        yield pd.DataFrame({"place": np.arange(sums.size), "value": sums.ravel()})

    out = np.zeros(shape)
    parts = rows.mapInPandas(total, "place int, value double")
    for r in parts.groupBy("place").agg(F.sum("value").alias("value")).collect():
        out.flat[r["place"]] = r["value"]
    return out
