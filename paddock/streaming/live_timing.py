"""A live timing board, kept from the stream of laps.

Spark's streaming state holds the laps of every race, one entry for each lap of a
car with the delivery it came from. A micro-batch thus reads new laps and the state
of races near theirs only. A correction replaces its lap wherever it stands, so the
board can fall back to an earlier best time. Cars with new laps are appended to
the board under the number of their micro-batch; one that runs again after a
failure replaces its own rows.

Races with neighbouring ids are updated at once, in NumPy arrays, which are also what
the state keeps, compressed: a car or a lap costs no Python call of its own.

The state grows with all races ever timed, since late corrections reach back to
any of them. Keep it on the executors' disks with the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from paddock.operators.keyed import KeyedTable
from paddock.operators.tables import race_bucket
from paddock.streaming.deliveries import delivery_stream, run_stream
from paddock.workspace import Workspace

BOARD = "race_id long, driver_id long, laps long, last_lap int, position int, last_ms int, best_ms int, best_lap int"
_FIELDS = dict(field.split() for field in BOARD.split(", "))
_LINE = ", ".join(f"{name} long" for name in _FIELDS)
#: The sorted dates of the deliveries, and the laps as ``_newest`` gives them.
_STATE = "dates array<string>, laps binary"
_NUMBERS = ("lap", "milliseconds", "position")
#: So many consecutive race ids share an entry of the state.
RACES_TOGETHER = 16
#: Stand for NULL, below every number of a lap, and for no number yet, above them.
_NULL, _NEVER = -(2**40), 2**40
#: The board is compacted after so many micro-batches.
COMPACT_EVERY = 50


def _newest(laps: np.ndarray) -> np.ndarray:
    """One entry for each lap of a car, in their order: the latest, and within a delivery the greatest.

    The rows of ``laps`` are race, driver, lap, delivery, milliseconds and position.
    """
    laps = laps[:, np.lexsort(laps[::-1])]
    last = np.ones(laps.shape[1], bool)
    last[:-1] = (laps[:3, 1:] != laps[:3, :-1]).any(axis=0)
    return laps[:, last]


def _lines(laps: np.ndarray, new: np.ndarray) -> pd.DataFrame:
    """The lines of the board for the cars in ``laps``, as ``_newest`` gives them, that have ``new`` laps."""
    race, driver, lap, _, milliseconds, position = laps
    first = np.flatnonzero(np.append(True, (laps[:2, 1:] != laps[:2, :-1]).any(axis=0)))
    count = np.diff(first, append=lap.size)
    last = first + count - 1
    timed = np.where((lap != _NULL) & (milliseconds != _NULL), milliseconds, _NEVER)
    best = np.minimum.reduceat(timed, first)
    best_lap = np.minimum.reduceat(np.where(timed == np.repeat(best, count), lap, _NEVER), first)
    none = best == _NEVER
    best, best_lap = np.where(none, _NULL, best), np.where(none, _NULL, best_lap)
    values = (race[first], driver[first], count, lap[last], position[last], milliseconds[last], best, best_lap)
    return pd.DataFrame(dict(zip(_FIELDS, values)))[np.logical_or.reduceat(new, first)]


def _update_races(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Take new laps of some races into their state and give the lines of their cars."""
    dates, laps = [], np.empty((6, 0), np.int64)
    if state.exists:
        dates, packed = state.get
        laps = np.frombuffer(zlib.decompress(packed), np.int64).reshape(6, -1)
    cars = []
    for rows in batches:
        codes, found = pd.factorize(rows["file_date"])
        merged = sorted({*dates, *found})
        place = {date: k for k, date in enumerate(merged)}
        old, added = (np.array([place[d] for d in known], np.int64) for known in (dates, found))
        race, driver, lap, milliseconds, position = (rows[c].to_numpy() for c in ("raceId", "driverId", *_NUMBERS))
        stored = np.stack([*laps[:3], old[laps[3]], *laps[4:]])
        laps, dates = _newest(np.hstack([stored, np.stack([race, driver, lap, added[codes], milliseconds, position])])), merged
        cars.append(rows[["raceId", "driverId"]].drop_duplicates())
    state.update((dates, zlib.compress(laps.tobytes(), 1)))
    yield _lines(laps, pd.MultiIndex.from_arrays(laps[:2]).isin(pd.MultiIndex.from_frame(pd.concat(cars))))


def board_table(spark: SparkSession, ws: Workspace) -> KeyedTable:
    return KeyedTable(spark, f"{ws.root}/streamed/live_timing", ("race_id", "driver_id"))


def start_live_timing(spark: SparkSession, folder: str, ws: Workspace, available_now: bool = True) -> StreamingQuery:
    """Keep laps, position, latest and best lap of every car from the lap landing folder.

    Laps without a race or driver id belong to no car and are left out. A lap
    without a number counts as one lap, which is neither the last nor the best.
    """
    laps = delivery_stream(spark, folder, "lap_times").where("raceId IS NOT NULL AND driverId IS NOT NULL")
    numbers = (F.coalesce(F.col(c).cast("long"), F.lit(_NULL)).alias(c) for c in _NUMBERS)
    together = race_bucket(F.col("raceId"), RACES_TOGETHER).alias("together")
    laps = laps.select(together, "raceId", "driverId", F.coalesce("file_date", F.lit("")).alias("file_date"), *numbers)
    lines = laps.groupBy("together").applyInPandasWithState(_update_races, _LINE, _STATE, "update", GroupStateTimeout.NoTimeout)
    lines = lines.select(*(F.nullif(F.col(name), F.lit(_NULL)).cast(kind).alias(name) for name, kind in _FIELDS.items()))
    board = board_table(spark, ws)

    def handle(batch: DataFrame, batch_id: int) -> None:
        board.append(f"{batch_id:012d}", batch)
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            board.compact()

    return run_stream(lines, handle, ws.checkpoint("live_timing"), available_now, output_mode="update")
