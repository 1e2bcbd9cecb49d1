"""Numpy helpers for tasks that fit a model to sets of names; Spark adds up what they return."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def carried_names(batch: pa.RecordBatch, names: list[str]) -> np.ndarray:
    """One row per set in the column ``names``, with a one for each of the given names that it holds."""
    sets = batch["names"]
    carried = np.zeros((len(sets), len(names)))
    of = np.repeat(np.arange(len(sets)), pc.list_value_length(sets).to_numpy())
    carried[of, pc.index_in(sets.flatten(), value_set=pa.array(names, sets.type.value_type)).to_numpy()] = 1
    return carried


def summed(rows: DataFrame, part: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """The sum of ``part`` over all batches of ``rows``: an array of the given shape, however many rows.

    Each task adds up its own batches, then Spark the tasks. Sums of whole numbers are exact.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            total += part(batch)
        places = np.flatnonzero(total)
        yield pa.record_batch([pa.array(places), pa.array(total.ravel()[places])], ["place", "amount"])

    sums = np.zeros(shape)
    for place, amount in rows.mapInArrow(add, "place long, amount double").groupBy("place").agg(F.sum("amount")).collect():
        sums.flat[place] = amount
    return sums
