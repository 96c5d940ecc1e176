"""Incremental verification restricted to the keys touched in a time window."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from parity import workdir
from parity.functions.joins import restrict_to_keys, small_side
from parity.functions.time import ntz
from parity.operators.compare import compare, value_columns


def verify_time_window(src: DataFrame, dst: DataFrame, keys: Sequence[str], time_column: str,
                       t_from: dt.datetime, t_to: dt.datetime) -> DataFrame:
    """Statuses (over whole tables) of keys whose kept row on some side lies in the window.

    A key's kept row is its greatest row, so a key can only qualify if at
    least one of its rows lies in the window.  Those candidate keys are found
    with a filter that pushes into both scans; only rows of candidate keys
    then enter the comparison shuffle.  The candidate set is stored once in
    the checkpoint folder and broadcast when it is counted under the
    broadcast bound, so the rows are filtered where they are read.
    """
    keys = list(keys)
    in_window = (F.col(time_column) >= ntz(t_from)) & (F.col(time_column) < ntz(t_to))
    candidates = workdir.cut_lineage(
        src.where(in_window).select(F.struct(*keys).alias("_k"))
        .unionByName(dst.where(in_window).select(F.struct(*keys).alias("_k"))).distinct())
    candidates = small_side(candidates)
    compared = compare(restrict_to_keys(src, candidates, keys), restrict_to_keys(dst, candidates, keys), keys,
                       value_columns(src, keys))

    def kept_in_window(row: str):
        t = F.col(f"{row}.{time_column}")
        return (t >= ntz(t_from)) & (t < ntz(t_to))

    keep = F.coalesce(kept_in_window("src_row"), F.lit(False)) | F.coalesce(kept_in_window("dst_row"), F.lit(False))
    return compared.where(keep).select(*keys, "status", "src_n", "dst_n")
