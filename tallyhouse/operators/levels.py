"""Estimation of each slice's opening value for a bounded level, such as stock or an account balance.

Each replayed slice is summarised as a trial: its opening and closing levels, and how far the opening
level could shift before an accept/reject decision would change. Chaining a key's trials gives the
opening levels for the next iteration. These are exact while the shifts stay within those margins.
Beyond them, the level has hit a bound and tends to stop depending on its opening value, so the shift
is assumed not to propagate. The estimates affect only the number of iterations, never the result.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.operators.slices import SLICE_COL

# Larger than any possible level change, but small enough to add and subtract without 64-bit overflow.
UNLIMITED = 2**61

TRIAL_COLUMNS = "opening long, closing long, least_shift long, most_shift long, admits_below long, admits_above long"


@dataclass(frozen=True)
class LevelBounds:
    """The minimum and maximum level allowed after a step. ``floor`` may be an array with one value per step."""

    floor: int | np.ndarray = -UNLIMITED
    ceiling: int = UNLIMITED

    def trial(
        self, opening_level: int, deltas: np.ndarray, accepted: np.ndarray
    ) -> dict[str, int]:
        """Summarise the replay of one key's signed ``deltas``, starting from ``opening_level``."""
        applied_deltas = np.where(accepted, deltas, 0)
        attempted_levels = (
            opening_level + np.cumsum(applied_deltas) - applied_deltas + deltas
        )
        # A step stays within bounds when the opening level shifts by an amount between these two values.
        min_shift = self.floor - attempted_levels
        max_shift = self.ceiling - attempted_levels
        return {
            "opening": opening_level,
            "closing": opening_level + int(applied_deltas.sum()),
            "least_shift": int(min_shift[accepted].max(initial=-UNLIMITED)),
            "most_shift": int(max_shift[accepted].min(initial=UNLIMITED)),
            "admits_below": int(max_shift[max_shift < 0].max(initial=-UNLIMITED)),
            "admits_above": int(min_shift[min_shift > 0].min(initial=UNLIMITED)),
        }


def propagate_opening_levels(trials_df: DataFrame, key: str) -> DataFrame:
    """Derive the ``opening`` level of each key and slice from the trials. Expects one trial per key and slice."""

    def chain_trials(key_trials: pa.Table) -> pa.Table:
        key_trials = key_trials.sort_by(SLICE_COL)
        levels = [key_trials["opening"][0].as_py()]
        for trial in key_trials.to_pylist():
            shift = levels[-1] - trial["opening"]
            same_rejections = trial["admits_below"] < shift < trial["admits_above"]
            propagated_shift = (
                min(max(shift, trial["least_shift"]), trial["most_shift"])
                if same_rejections
                else 0
            )
            levels.append(trial["closing"] + propagated_shift)
        return key_trials.select([key, SLICE_COL]).append_column(
            "opening", pa.array(levels[:-1])
        )

    return trials_df.groupBy(key).applyInArrow(
        chain_trials, trials_df.select(key, SLICE_COL, "opening").schema
    )
