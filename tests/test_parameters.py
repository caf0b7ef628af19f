"""Test parsing and validation of run and scheme parameters."""

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tierpay import Run, Scheme
from tierpay.run import parse_regions


@given(st.lists(st.integers(0, 99), min_size=1))
def test_parse_regions_ignores_padding_duplicates_and_order(codes):
    padded = "-".join(f"{code:02d}" for code in codes)
    assert parse_regions(padded) == parse_regions(codes) == tuple(sorted(set(codes)))


@pytest.mark.parametrize(
    "wrong",
    [
        *({"role": role} for role in (5, "ae", "SPV", None)),
        *(
            {"regions": regions}
            for regions in ("", "1-", "-1", "1,2", "1-x", "1\n", [], [-1])
        ),
        {"position": 2},
        {"entity": 3},
        {"month": 13},
        {"year": 0},
    ],
    ids=str,
)
def test_run_rejects_invalid_parameters(wrong):
    with pytest.raises(ValueError):
        Run(**{"year": 2025, "month": 6} | wrong)


def test_run_accepts_role_and_entity_codes():
    assert [Run(2025, 6, role=code).role for code in (2, 3, "4")] == [
        "AE",
        "AAM",
        "RBM",
    ]
    assert [Run(2025, 6, entity=code).entity for code in (0, 1, 2)] == [
        "main",
        "main",
        "alternate",
    ]


@pytest.mark.parametrize(
    "terms",
    [
        '{"letter_no": "X01"}',
        '{"rates": {}}',
        '{"multipliers": {}}',
        '{"multipliers": {"0": 1}}',
        '{"multipliers": {"0.8": 0.1234567}}',
        '{"group_rates": {"SPV": {"1": 0.1}}}',
        '{"new_outlets": {"middle_from": 1}}',
        '{"new_outlets": {"tariffs": [1, 2]}}',
        '{"new_outlets": {"gates": 5}}',
    ],
)
def test_scheme_rejects_invalid_terms(terms):
    with pytest.raises(ValueError):
        Scheme.from_json(terms)


def test_scheme_without_overrides_equals_default():
    assert Scheme.from_json("{}") == Scheme()
    assert Scheme(letter_no="0170/B").code == 17
