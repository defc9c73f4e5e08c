"""Hidden counts, intervals and as-of joins against brute force. All numbers are made up for the tests."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pytest
from conftest import canon
from pyspark.sql import functions as F

from tolk import jobs
from tolk.plans import release, waits, wait_certainty
from tolk.sources.tables import load_sources


def with_totals(body: np.ndarray) -> np.ndarray:
    wide = np.hstack([body, body.sum(axis=1, keepdims=True)])
    return np.vstack([wide, wide.sum(axis=0)])


def recoverable(numbers: np.ndarray, hidden: np.ndarray) -> set:
    """Hidden cells that have one value in all tables that fit what is shown (numbers up to 2 away are tried)."""
    body = numbers[:-1, :-1]
    free = np.argwhere(hidden[:-1, :-1])
    steps = np.array(list(itertools.product(range(-2, 3), repeat=len(free)))).reshape(5**len(free), len(free))
    tables = np.repeat(body[None], len(steps), axis=0)
    for k, (i, j) in enumerate(free):
        tables[:, i, j] += steps[:, k]
    positive = ((tables > 0) | (body == 0)).all(axis=(1, 2))
    tables = np.concatenate([tables, tables.sum(axis=2, keepdims=True)], axis=2)
    tables = np.concatenate([tables, tables.sum(axis=1, keepdims=True)], axis=1)
    fits = tables[positive & ((tables == numbers) | hidden).all(axis=(1, 2))]
    return {(i, j) for i, j in np.argwhere(hidden).tolist() if (fits[:, i, j] == numbers[i, j]).all()}


def test_no_hidden_count_can_be_recovered():
    rng, unsafe_tables = np.random.default_rng(2), 0
    for _ in range(400):
        rows, columns = rng.integers(1, 4), rng.integers(1, 4)
        body = rng.choice([0, 1, 1, 2, 3, 5, 9, 40], (rows, columns))
        body = body[body.any(axis=1)][:, body.any(axis=0)]
        if not body.size:
            continue
        numbers = with_totals(body)
        first = (numbers > 0) & (numbers <= release.SMALL)
        if first[:-1, :-1].sum() > 7:
            continue
        hidden = release.hidden_cells(numbers)
        unsafe = recoverable(numbers, first)
        unsafe_tables += bool(unsafe)
        assert (hidden | ~first).all() and not (hidden & (numbers == 0)).any()
        assert (hidden & ~first).sum() <= 3 * len(unsafe)
        if hidden[:-1, :-1].sum() <= 7:
            assert not recoverable(numbers, hidden), numbers
    assert unsafe_tables > 50


def test_released_numbers_are_exact_and_totals_add_up(spark, sf_dir):
    src = load_sources(spark, sf_dir)
    from tolk.operators.window import all_months
    true = {tuple(r)[:3]: r.referrals for r in release.referral_totals(src, all_months()).collect()}
    released = {tuple(r)[:3]: r.referrals for r in jobs.released_referral_counts(spark, sf_dir).collect()}
    assert true.keys() == released.keys()
    assert all(released[k] in (None, n) for k, n in true.items())
    assert all(released[k] is None for k, n in true.items() if n <= 4)
    for month in {k[0] for k in true}:
        assert true[month, None, None] == sum(n for k, n in true.items() if k[0] == month and None not in k)


def test_interval_equals_plain_resampling_and_covers_the_truth():
    rng = np.random.default_rng(5)
    sample = rng.gamma(1.5, 20, 60).astype(int)
    days, counts = np.unique(sample, return_counts=True)
    plain = rng.choice(sample, (20000, 60)).mean(axis=1)
    drawn = wait_certainty.redrawn_means(days, counts, rng)
    width = np.subtract(*np.percentile(plain, [97.5, 2.5]))
    assert np.abs(np.percentile(drawn, [2.5, 97.5]) - np.percentile(plain, [2.5, 97.5])).max() < 0.06 * width
    covered = 0
    for _ in range(300):
        days, counts = np.unique(rng.poisson(30, 80), return_counts=True)
        low, high = np.percentile(wait_certainty.redrawn_means(days, counts, rng, 1000), [2.5, 97.5])
        covered += low <= 30 <= high
    assert 0.90 <= covered / 300 <= 0.98


def test_wait_gaps_equal_the_means_by_hand(spark, sf_dir):
    from tolk.functions.dates import in_period
    src = load_sources(spark, sf_dir)
    first = waits.numbered_contacts(src, by=["org_code"], n=1).where(in_period("contact_date") & F.col("wait_days").isNotNull())
    by_org: dict = {}
    for r in first.collect():
        by_org.setdefault(r.org_code, {"en": [], "other": []})[r.cohort].append(r.wait_days)
    got = jobs.wait_gap_certainty(spark, sf_dir).collect()
    assert {r.org_code for r in got} == {o for o, c in by_org.items() if all(c.values())}
    for r in got:
        en, other = by_org[r.org_code]["en"], by_org[r.org_code]["other"]
        assert (r.pathways_en, r.pathways_other) == (len(en), len(other))
        assert r.gap == pytest.approx(np.mean(other) - np.mean(en))
        assert (r.low is None) == (min(len(en), len(other)) < 30)
    assert canon(jobs.wait_gap_certainty(spark, sf_dir).collect()) == canon(got)
