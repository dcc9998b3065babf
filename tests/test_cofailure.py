"""Tests for detecting groups of co-failing devices, using synthetic outages."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations

from opsloom.network import cofailure
from opsloom.network.cofailure import find_failure_groups
from opsloom.network.incidents import IncidentRules
from tests.support import create_df, collect_sorted_rows

START = datetime(2024, 3, 1)
RULES = IncidentRules()
FAULT_TIMES = [START + timedelta(days=3 * n) for n in range(20)]
MICROSECOND = timedelta(microseconds=1)
FINEST_GRAIN_MICROS = min(RULES.grains) // MICROSECOND


def compute_groups(spark, outages, **options):
    episodes_df = create_df(spark, "device_id int, down_at timestamp_ntz", outages)
    groups_df = find_failure_groups(
        episodes_df, RULES.grains, RULES.min_faults, RULES.min_surprise, **options
    )
    return sorted(
        collect_sorted_rows(groups_df, "device_id", "group", "members", "grain")
    )


def brute_force_groups(outages):
    events = [(n, (ts - datetime(1970, 1, 1)) // MICROSECOND) for n, ts in outages]
    span = max(ts for _, ts in events) - min(ts for _, ts in events)
    widths = sorted(grain // MICROSECOND for grain in RULES.grains)
    grids = [(width, offset) for width in widths for offset in (0, width // 2)]
    groups, finest_grain = {n: {n} for n, _ in events}, {}
    threshold = RULES.min_surprise + math.log1p(len(groups) * len(grids))
    for width, offset in grids:
        buckets = defaultdict(set)
        for n, ts in events:
            buckets[n].add((ts + offset) // width)
        for left, right in combinations(buckets, 2):
            observed = len(buckets[left] & buckets[right])
            sizes = (len(buckets[left]), len(buckets[right]))
            expected = math.prod(sizes) / (span / width + 1)
            if observed <= expected or observed < max(RULES.min_faults, max(sizes) / 4):
                continue
            if (
                observed * math.log(observed / expected) - (observed - expected)
                >= threshold
            ):
                merged = groups[left] | groups[right]
                groups |= dict.fromkeys(merged, merged)
                finest_grain = {left: width, right: width} | finest_grain
    return [
        (n, min(groups[n]), len(groups[n]), max(map(finest_grain.get, groups[n])))
        for n in sorted(finest_grain)
    ]


def test_finds_group_when_lowest_id_device_flaps(spark):
    outages = [(n, ts) for ts in FAULT_TIMES for n in range(10)]
    outages += [(0, FAULT_TIMES[-1] + timedelta(hours=6 * n)) for n in range(1, 71)]
    assert compute_groups(spark, outages) == [
        (n, 1, 9, FINEST_GRAIN_MICROS) for n in range(1, 10)
    ]


def test_independent_outages_between_faults_do_not_split_group(spark):
    outages = [(n, ts) for ts in FAULT_TIMES for n in range(10)]
    outages += [
        (n, ts + timedelta(hours=6 * (n + 1)))
        for ts in FAULT_TIMES[:-1]
        for n in range(10)
    ]
    assert compute_groups(spark, outages) == [
        (n, 0, 10, FINEST_GRAIN_MICROS) for n in range(10)
    ]


def test_groups_match_brute_force_near_thresholds_with_small_tiles(spark):
    rng, outages = random.Random(3), []

    def generate_timestamps(count):
        return [START + timedelta(days=rng.uniform(0, 120)) for _ in range(count)]

    for group in range(16):
        faults, max_delay_minutes = (
            generate_timestamps([3, 4, 8, 16][group % 4]),
            [0, 20, 200][group % 3],
        )
        for n in range(group, 128, 16):
            independent_times = generate_timestamps(
                rng.choice([0, 1, 3]) * len(faults) + rng.randrange(2)
            )
            delayed_times = [
                ts + timedelta(minutes=rng.uniform(0, max_delay_minutes))
                for ts in faults
            ]
            outages += [(n, ts) for ts in independent_times + delayed_times]
    expected = brute_force_groups(outages)
    assert len({grain for *_, grain in expected}) == 2 and 50 < len(expected) < 128
    assert compute_groups(spark, outages, block_devices=2) == expected


def test_coincidental_pairs_are_pruned_within_tiles(spark, monkeypatch):
    rng = random.Random(5)
    original_fn = cofailure._pairs_across_stars
    candidates = []

    def capture_candidates(*args):
        candidates.append(original_fn(*args))
        return candidates[-1]

    monkeypatch.setattr(cofailure, "_pairs_across_stars", capture_candidates)
    outages = [
        (n % 300, START + timedelta(days=rng.uniform(0, 70))) for n in range(6000)
    ]
    assert compute_groups(spark, outages) == brute_force_groups(outages)
    assert candidates[0].count() < 300


def test_saturated_bitmaps_match_brute_force_across_many_tasks(spark, monkeypatch):
    monkeypatch.setattr(cofailure, "PAIRS_PER_TASK", 1000)
    rng = random.Random(7)
    start = datetime(1966, 1, 1)

    def generate_timestamps(count):
        return [start + timedelta(days=rng.uniform(0, 3000)) for _ in range(count)]

    faults = [generate_timestamps(300) for _ in range(4)]
    outages = [
        (n, ts)
        for n in range(16)
        for ts in faults[n % 4] + generate_timestamps(1200 - 60 * n)
    ]
    expected = brute_force_groups(outages)
    assert (
        4 < len(expected)
        and compute_groups(spark, outages, block_devices=2) == expected
    )
