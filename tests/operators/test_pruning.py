from __future__ import annotations

from random import Random

import pytest

from lapledger.operators import pruning
from lapledger.operators.pruning import near_keys
from tests.support import to_multiset

KEYS = [None, -(2**63), 2**63 - 1, *range(-50_000, 50_000, 97)]


@pytest.mark.parametrize("wanted", [[], KEYS[:3], KEYS[100:160]])
def test_pruning_is_exact_for_small_key_sets(frame, wanted):
    pruned_df = near_keys(
        frame("id long", zip(KEYS)), frame("id long", zip(wanted * 2)), "id"
    )
    assert to_multiset(pruned_df) == to_multiset(zip(wanted))


@pytest.mark.parametrize("listed", [3, 100, 2000])
def test_pruning_has_no_false_negatives_for_large_key_sets(frame, monkeypatch, listed):
    monkeypatch.setattr(pruning, "LISTED_KEYS", listed)
    wanted = KEYS[:3] + Random(0).sample(KEYS[3:400], 200)
    pruned_df = near_keys(
        frame("id long", zip(KEYS)), frame("id long", zip(wanted)), "id"
    )
    assert to_multiset(pruned_df) >= to_multiset(zip(wanted))
