"""Pure planning helpers: FK graph walks, seeds, ratios, key layouts."""

from keyloom.functions.keys import KeyOverflow, key_prefix, prefixed_layout
from keyloom.plans.graph import table_seed
from keyloom.plans.tablegraph import Edge, break_cycles, levels, strong_groups
from keyloom.plans.volumes import name_ratio


def test_two_table_cycle_defers_the_nullable_edge():
    edges = [Edge("country", "currency", "fk_country_currency", False), Edge("currency", "country", "fk_currency_country", True)]
    removed = break_cycles(["country", "currency"], edges)
    assert [e.name for e in removed] == ["fk_currency_country"]


def test_self_reference_is_deferred_and_chain_levels():
    edges = [
        Edge("customer", "customer", "fk_referrer", True),
        Edge("account", "customer", "fk_owner", False),
        Edge("entry", "account", "fk_account", False),
    ]
    removed = break_cycles(["customer", "account", "entry"], edges)
    assert [e.name for e in removed] == ["fk_referrer"]
    active = [e for e in edges if e not in removed]
    assert levels(["customer", "account", "entry"], active) == {"customer": 0, "account": 1, "entry": 2}


def test_no_removed_edge_could_be_kept():
    edges = [
        Edge("a", "b", "c1", False),
        Edge("b", "c", "c2", False),
        Edge("c", "a", "c3", False),
        Edge("c", "b", "c4", True),
    ]
    nodes = ["a", "b", "c"]
    removed = break_cycles(nodes, edges)
    active = [e for e in edges if e not in removed]
    for e in removed:
        assert strong_groups(nodes, active + [e])


def test_strong_groups_report_cycles_only():
    edges = [Edge("x", "y", "e1", True), Edge("y", "x", "e2", True), Edge("z", "x", "e3", False)]
    groups = strong_groups(["x", "y", "z"], edges)
    assert groups == {"x": ["x", "y"], "y": ["x", "y"]}


def test_table_seed_formula():
    assert table_seed(42, 0, "company", None) == 1969027170


def test_name_ratio_order():
    assert name_ratio("pp_order_entry") == 10
    assert name_ratio("account_details") == 1
    assert name_ratio("stmt_entry") == 20
    assert name_ratio("widget") == 5


def test_prefixed_layout():
    prefix, width = prefixed_layout("customer", 14, 7)
    assert prefix + str(7).zfill(width) == "CUST00000007"
    assert key_prefix("audit_log") == "AUDI"
    try:
        prefixed_layout("country", 2, 802)
        raise AssertionError("expected an overflow")
    except KeyOverflow:
        pass
