"""The fixed-size filter never loses a member, whatever its bits say about others."""

import pytest

from cabflow.llm import membership


@pytest.mark.parametrize("bits", [1 << 25, 1 << 6])
def test_members_are_kept_and_others_told_apart(spark, monkeypatch, bits):
    monkeypatch.setattr(membership, "BITS", bits)
    rows = spark.range(-500, 3000).selectExpr("id AS k", "id % 7 AS other")
    members = spark.range(-400, 3000, 40)
    wanted = {r.id for r in members.collect()}
    likely = {r.k for r in membership.likely_members(rows, "k", members).collect()}
    assert wanted <= likely and (bits < 100 or len(likely) < 100)
    rest = [r.k for r in membership.without_members(rows, "k", members).collect()]
    assert sorted(rest) == sorted(set(range(-500, 3000)) - wanted)
    assert membership.likely_members(rows, "k", members.where("false")).count() == 0
