"""Groups of devices and accounts: chains of any length, and equal names of different things."""

import json

from shopflow.operators.persons import person_groups


def test_chain_and_equal_names(spark):
    # Made-up messages: a chain of 120 devices, each sharing an account with the next, and a device named like an account.
    used = [(f"m{i:03}", f"u{i + step}") for i in range(120) for step in (0, 1)] + [("u5", None), ("x", ""), ("x", "alone")]
    rows = [(n, json.dumps({"common": {"mid": mid, "uid": uid}, "ts": n})) for n, (mid, uid) in enumerate(used)]
    found = {r["mid"]: tuple(r)[1:] for r in person_groups(spark.createDataFrame(rows, "msg_offset long, value string")).collect()}
    assert {found[f"m{i:03}"] for i in range(120)} == {("m000", 120, 121)}
    assert (found["u5"], found["x"]) == (("u5", 1, 0), ("x", 1, 1))
