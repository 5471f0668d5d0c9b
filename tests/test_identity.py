"""Client identity: alias chains against a brute-force walk, the name lookup, header mapping."""

import random

import pytest

from duebook.operators.clients import client_dimension, resolve_alias_chains
from duebook.operators.ledgers import canonical_header, header_mapping, normalize_headers


def brute_chains(pairs):
    """Follow pointers one at a time, remembering the path."""
    ptr = {}
    for a, t in pairs:
        ptr[a] = min(ptr.get(a, t), t)
    out = {}
    for start in ptr:
        path, node = [start], ptr[start]
        while node in ptr and node not in path:
            path.append(node)
            node = ptr[node]
        if node in ptr:  # entered a cycle
            cycle = path[path.index(node):]
            m = min(cycle)
            out[start] = (m, path.index(m), True)
        else:
            out[start] = (node, len(path), False)
    return out


def run_chains(spark, pairs):
    df = spark.createDataFrame(pairs, "alias_id string, corp_id string")
    return {r.alias_id: (r.canonical_id, r.hops, r.in_cycle) for r in resolve_alias_chains(df).collect()}


def test_chains_cycles_and_tails(spark):
    pairs = [
        ("10", "11"), ("11", "12"), ("12", "99"),          # chain ending at a non-alias
        ("20", "21"), ("21", "22"), ("22", "20"),          # three-cycle
        ("30", "20"),                                      # tail into the cycle
        ("40", "40"),                                      # self-loop
        ("1,234.0", "0050"), ("50", "7"),                  # normalised ids: 1234 -> 50 -> 7
    ]
    got = run_chains(spark, pairs)
    assert got["10"] == ("99", 3, False)
    assert got["20"] == ("20", 0, True)
    assert got["21"] == ("20", 2, True)
    assert got["22"] == ("20", 1, True)
    assert got["30"] == ("20", 1, True)
    assert got["40"] == ("40", 0, True)
    assert got["1234"] == ("7", 2, False)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_chains_match_brute_force_on_random_graphs(spark, seed):
    rng = random.Random(seed)
    ids = [str(i) for i in range(60)]
    pairs = [(a, rng.choice(ids)) for a in rng.sample(ids, 45)]
    assert run_chains(spark, pairs) == brute_chains(pairs)


def test_long_chain_resolves(spark):
    pairs = [(str(i), str(i + 1)) for i in range(1, 200)]
    got = run_chains(spark, pairs)
    assert got["1"] == ("200", 199, False)
    assert got["199"] == ("200", 1, False)


def test_client_dimension_first_row_wins_after_stripping(spark):
    # Made-up client names for the test.
    rows = [(" 7\t", "Acme Pvt Ltd ", 1), ("7", "Acme Private Limited", 2), ("8", None, 3), ("8", "Later", 4), ("c9", "x", 5), ("C9", "y", 6)]
    df = spark.createDataFrame(rows, "client_id string, client_name string, row_seq bigint")
    got = {r.client_id: (r.client_name, r.row_seq) for r in client_dimension(df).collect()}
    assert got == {"7": ("Acme Pvt Ltd", 1), "8": (None, 3), "c9": ("x", 5), "C9": ("y", 6)}


def test_header_mapping():
    assert canonical_header(" Corp ID") == "corp_id"
    assert canonical_header("Invoice No.") == "invoice_no"
    assert canonical_header("Payment Ref \nNumber Part2") == "payment_ref_2"
    assert canonical_header("write off") == "write_off"
    assert canonical_header("Invoice creation\nDate") == "invoice_creation_date"
    assert canonical_header("Sheet Note") == "Sheet Note"
    with pytest.raises(ValueError):
        header_mapping(["Corp ID", "corp_id"])


def test_normalize_headers_keeps_rows(spark):
    df = spark.createDataFrame([("a", "b.c", 1)], "`Booking ID` string, `Grand.Total` string, `Credit Days` int")
    out = normalize_headers(df)
    assert out.columns == ["booking_id", "Grand.Total", "credit_days"]
    assert [tuple(r) for r in out.collect()] == [("a", "b.c", 1)]
