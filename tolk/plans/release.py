"""Referral counts for publication, from which no small count can be worked out.

Small numbers are hidden. As rows and columns add up to published totals, a hidden number may still follow
from the others by subtraction, so further ones are hidden where, and only where, that is the case.

A month's numbers form a table of providers by languages whose last row and column are the totals. With the
totals outside the corner taken as negative, every row and column adds up to zero. Someone who looks for
another set of hidden numbers that fits can therefore only add 1 and take away 1 in turn around a closed
path of hidden cells. So a hidden number is safe exactly if such a path runs through it that takes no
number below 1. A step from a row to a column stands for adding there, one back for taking away.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tolk.operators.aggregates import sum_flags
from tolk.operators.window import ReportWindow
from tolk.plans.top_languages import pathway_month_flags
from tolk.sources.tables import Sources

# Numbers up to this one could point to a person.
SMALL = 4


def referral_totals(src: Sources, window: ReportWindow) -> DataFrame:
    """Referrals per month, provider and language with all totals, from one pass; a total's column is null."""
    named = pathway_month_flags(src, window, by=("org_code",)).where("preferred_lang IS NOT NULL AND referrals > 0")
    counts = sum_flags(named, ["month", "org_code", "preferred_lang"], {"referrals": "referrals"})
    month, org, language = F.col("month"), F.col("org_code"), F.col("preferred_lang")
    return (counts.groupingSets([[month, org, language], [month, org], [month, language], [month]], month, org, language)
            .agg(F.sum("referrals").alias("referrals")))


class HiddenCells:
    """The hidden cells of a table with totals, as steps between its rows and columns."""

    def __init__(self, numbers: np.ndarray):
        """``numbers`` ends with the totals; 0 marks cells that aren't published at all."""
        self.numbers, self.hidden = numbers, np.zeros(numbers.shape, bool)
        sign = np.ones(numbers.shape, int)
        sign[-1], sign[:, -1] = -1, -1
        sign[-1, -1] = 1
        # Whether a step adds to a negative total is the same as taking away from it.
        self.can_add = (numbers > 0) & ((sign > 0) | (numbers > 1))
        self.can_take = (numbers > 0) & ((sign < 0) | (numbers > 1))
        self.steps: tuple[dict, dict] = defaultdict(set), defaultdict(set)  # onward and backward

    def hide(self, row: int, column: int) -> None:
        self.hidden[row, column] = True
        r, c = ("row", row), ("column", column)
        for able, start, end in ((self.can_add, r, c), (self.can_take, c, r)):
            if able[row, column]:
                self.steps[0][start].add(end)
                self.steps[1][end].add(start)

    def _way(self, start: tuple, end: tuple) -> bool:
        """Whether steps lead from ``start`` to ``end`` other than the direct one; looks from both sides, the narrower first."""
        seen, edge = ({start}, {end}), [{start}, {end}]
        while edge[0] and edge[1]:
            side = int(len(edge[1]) < len(edge[0]))
            found = {b for a in edge[side] for b in self.steps[side][a] if {a, b} != {start, end}} - seen[side]
            if found & seen[1 - side]:
                return True
            seen[side].update(found)
            edge[side] = found
        return False

    def safe(self, row: int, column: int) -> bool:
        """Whether the hidden number could have another value for all that is shown."""
        r, c = ("row", row), ("column", column)
        return (self.can_add[row, column] and self._way(c, r)) or (self.can_take[row, column] and self._way(r, c))

    def protect(self, row: int, column: int) -> None:
        """Hide the rest of a rectangle around which the number can change: as few further numbers as possible, then small ones.

        The rectangle with the three totals always serves, as all its numbers can grow together.
        """
        cost = np.where(self.hidden, 0.0, 1 + self.numbers / (1 + self.numbers.max()) / 4)
        none = np.full(cost.shape, np.inf)
        best = none
        for here, beside in ((self.can_add, self.can_take), (self.can_take, self.can_add)):
            if here[row, column]:
                beside = np.where(beside, cost, np.inf)
                best = np.minimum(best, beside[row][None, :] + beside[:, column][:, None] + np.where(here, cost, np.inf))
        best[row], best[:, column] = np.inf, np.inf
        other_row, other_column = np.unravel_index(best.argmin(), best.shape)
        for cell in ((row, other_column), (other_row, column), (other_row, other_column)):
            if not self.hidden[cell]:
                self.hide(*cell)


def hidden_cells(numbers: np.ndarray, small: int = SMALL) -> np.ndarray:
    """Which cells of a table with totals in its last row and column must not be shown."""
    cells = HiddenCells(numbers)
    first = np.argwhere((numbers > 0) & (numbers <= small)).tolist()
    for cell in first:
        cells.hide(*cell)
    for cell in [c for c in first if not cells.safe(*c)]:
        if not cells.safe(*cell):  # an earlier one's rectangle may have helped
            cells.protect(*cell)
    return cells.hidden


def _release(month: pd.DataFrame) -> pd.DataFrame:
    """Hide numbers of one month."""
    places = []
    for column in ("org_code", "preferred_lang"):
        codes, names = pd.factorize(month[column])
        places.append(np.where(codes < 0, len(names), codes))
    numbers = np.zeros([p.max() + 1 for p in places], np.int64)
    numbers[tuple(places)] = month["referrals"]
    hidden = hidden_cells(numbers)[tuple(places)]
    return month.assign(referrals=month["referrals"].astype("Int64").mask(hidden))


def released_referral_counts(src: Sources, window: ReportWindow) -> DataFrame:
    """Referrals per month, provider and language with totals; hidden numbers are null.

    Numbers up to 4 are hidden, and for each that would follow from the rest at most three more. A task holds
    the published numbers of one month: providers times languages, however many referrals there are.
    """
    return referral_totals(src, window).groupBy("month").applyInPandas(
        _release, "month date, org_code string, preferred_lang string, referrals long")
