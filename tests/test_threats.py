"""Tests that check score calibration and host groups against brute-force calculations."""

import random

import numpy as np
import pytest

from tests.support import (
    event,
    sort_rows,
    collect_sorted_rows,
    read_table_rows,
    usable,
    write_tables,
)
from triage_prep.operators import components, joins
from triage_prep.plans import threats


@pytest.fixture
def steep_dir(tmp_path):
    """Two products: one perfectly separable by its continuous scores, one with a single class."""
    rng = random.Random(5)
    scores = [rng.random() for _ in range(30_000)]
    separable_events = [
        event(n, "malicious" if score > 0.7 else "benign", suspicion_score=score)
        for n, score in enumerate(scores)
    ]
    single_class_events = [event(-1, product_name="quiet", suspicion_score=0.5)] * 500
    return write_tables(
        tmp_path, security_events=separable_events + single_class_events
    )


@pytest.mark.parametrize("tables", ["data_dir", "odd_dir", "steep_dir", "empty_dir"])
def test_calibration_minimizes_regularized_log_loss(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    points_by_product = {}
    for row in usable(read_table_rows(input_dir, "security_events")):
        if row["suspicion_score"] is not None and 0 <= row["suspicion_score"] <= 1:
            point = row["suspicion_score"], row["label_binary"] == "malicious"
            points_by_product.setdefault(row["product_name"] or "unknown", []).append(
                point
            )

    curves = threats.suspicion_score_calibration(spark, input_dir).collect()
    assert sorted(curve.product_name for curve in curves) == sorted(points_by_product)
    for product, event_count, malicious_count, intercept, slope in curves:
        scores, is_malicious = np.array(points_by_product[product]).T
        residuals = 1 / (1 + np.exp(-intercept - slope * scores)) - is_malicious
        # With the L2 penalty the loss is strongly convex, so the gradient bounds the parameter error.
        gradient = [residuals.sum() + intercept, residuals @ scores + slope]
        assert np.linalg.norm(gradient) < 1e-7
        assert (event_count, malicious_count) == (len(scores), is_malicious.sum())


def brute_force_groups(input_dir):
    group_by_ip = {}
    for row in usable(read_table_rows(input_dir, "security_events")):
        endpoints = row["src_ip"], row["dst_ip"]
        if row["label_binary"] == "malicious" and None not in endpoints:
            merged = set(endpoints).union(
                *[group_by_ip.get(ip, ()) for ip in endpoints]
            )
            group_by_ip.update(dict.fromkeys(merged, merged))
    return sort_rows(
        (address, min(group), len(group)) for address, group in group_by_ip.items()
    )


@pytest.fixture
def chain_dir(tmp_path):
    """A 300-edge host chain, a gateway with 300 leaves, and names that test code point ordering."""
    edges = [(f"chain{n}", f"chain{n + 1}") for n in range(300)]
    edges += [("gateway", f"leaf{n}") for n in range(300)] + [
        ("😀", "\uffee"),
        ("a", "B"),
    ]
    events = [
        event(n, "malicious", src_ip=src, dst_ip=dst)
        for n, (src, dst) in enumerate(edges)
    ]
    return write_tables(tmp_path, security_events=events)


@pytest.mark.parametrize("tables", ["data_dir", "chain_dir", "empty_dir"])
def test_host_groups_match_brute_force(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    assert collect_sorted_rows(
        threats.affected_host_groups(spark, input_dir)
    ) == brute_force_groups(input_dir)


def test_host_groups_match_brute_force_with_full_graph_contraction(
    spark, chain_dir, monkeypatch
):
    monkeypatch.setattr(components, "MAX_REMAINING_EDGES", 0)
    assert collect_sorted_rows(
        threats.affected_host_groups(spark, chain_dir)
    ) == brute_force_groups(chain_dir)


def test_host_groups_match_brute_force_with_salted_joins(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 1)
    assert collect_sorted_rows(
        threats.affected_host_groups(spark, odd_dir)
    ) == brute_force_groups(odd_dir)
