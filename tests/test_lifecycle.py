"""The case state machine, idempotency keys and approvals, on made-up command histories."""

from __future__ import annotations

import datetime as dt
import itertools

import pytest

from procura.operators import lifecycle
from procura.sources.extracts import SCHEMAS

COMMAND_FIELDS = [f.split(" ")[0] for f in SCHEMAS["case_commands"].split(", ")]
USERS = SCHEMAS["users"]
T0 = dt.datetime(2026, 6, 1, 9)

# Made-up users: 1-3 are active humans, 4 is a system account, 5 left before the commands.
USER_ROWS = [
    (1, "U1", "Ann", "buyer", "human", dt.datetime(2025, 1, 1), None),
    (2, "U2", "Ben", "manager", "human", dt.datetime(2025, 1, 1), None),
    (3, "U3", "Cy", "manager", "human", dt.datetime(2025, 1, 1), None),
    (4, "SYS", "Robot", "system", "system", dt.datetime(2025, 1, 1), None),
    (5, "U5", "Dee", "manager", "human", dt.datetime(2025, 1, 1), dt.datetime(2026, 1, 1)),
]


def commands(spark, rows: list[dict]):
    full = []
    for i, r in enumerate(rows):
        base = {f: None for f in COMMAND_FIELDS}
        base.update(command_id=100 + i, episode_id=1, command_sequence=i + 1, idempotency_key=f"k{i}",
                    effective_at=T0 + dt.timedelta(hours=i), actor_user_id=1)
        base.update(r)
        full.append(tuple(base[f] for f in COMMAND_FIELDS))
    return spark.createDataFrame(full, SCHEMAS["case_commands"])


def replay(spark, rows):
    users = spark.createDataFrame(USER_ROWS, USERS)
    out = lifecycle.lifecycle_replay(commands(spark, rows), users)
    return [(r["command"], r["outcome"], r["state_after"]) for r in out.orderBy("replay_order").collect()]


OPEN = {"command": "open", "po_line_id": 7, "site_id": 1}


def tr(to, **kw):
    return {"command": "transition", "to_state": to, **kw}


def test_full_path_with_approvals(spark):
    out = replay(spark, [OPEN, {"command": "assign", "owner_user_id": 2}, tr("investigating"),
                         {"command": "create_action"}, tr("monitoring"), tr("resolved", approver_user_id=2),
                         tr("closed", approver_user_id=3)])
    assert [o for _, o, _ in out] == ["accepted"] * 7
    assert out[-1][2] == "closed"


@pytest.mark.parametrize("approver, ok", [(None, False), (1, False), (4, False), (5, False), (99, False), (2, True)])
def test_resolution_needs_a_valid_approver(spark, approver, ok):
    out = replay(spark, [OPEN, {"command": "assign", "owner_user_id": 2}, tr("investigating"),
                         {"command": "create_action"}, tr("monitoring"), tr("resolved", approver_user_id=approver)])
    assert out[-1][1] == ("accepted" if ok else "refused")
    assert out[-1][2] == ("resolved" if ok else "monitoring")


PATHS = {
    "open": [OPEN],
    "assigned": [OPEN, {"command": "assign", "owner_user_id": 2}],
    "investigating": [OPEN, {"command": "assign", "owner_user_id": 2}, tr("investigating")],
    "action_agreed": [OPEN, {"command": "assign", "owner_user_id": 2}, tr("investigating"), {"command": "create_action"}],
}
PATHS["monitoring"] = PATHS["action_agreed"] + [tr("monitoring")]
PATHS["resolved"] = PATHS["monitoring"] + [tr("resolved", approver_user_id=2)]
PATHS["closed"] = PATHS["resolved"] + [tr("closed", approver_user_id=3)]
PATHS["suppressed"] = [OPEN, {"command": "suppress", "approver_user_id": 2, "reason_code": "R",
                              "evidence_reference": "E1", "expires_at": T0 + dt.timedelta(days=30)}]
ALLOWED = {("open", "assigned"), ("assigned", "investigating"), ("investigating", "action_agreed"),
           ("action_agreed", "monitoring"), ("monitoring", "resolved"), ("resolved", "closed"),
           ("resolved", "investigating")}


@pytest.mark.parametrize("start, target", list(itertools.product(lifecycle.STATES, lifecycle.STATES)))
def test_transition_matrix(spark, start, target):
    out = replay(spark, PATHS[start] + [tr(target, approver_user_id=3)])
    assert out[-2][2] == start
    expected = (start, target) in ALLOWED
    assert out[-1][1] == ("accepted" if expected else "refused")
    assert out[-1][2] == (target if expected else start)


def test_idempotency_replay_conflict_and_refused_keys(spark):
    out = replay(spark, [
        OPEN,
        {"command": "assign", "owner_user_id": 2, "idempotency_key": "same"},
        {"command": "assign", "owner_user_id": 3, "idempotency_key": "same"},  # replay of the same command
        {"command": "add_note", "idempotency_key": "same"},  # another command under a used key
        {"command": "add_note", "idempotency_key": "fresh"},  # refused: not investigating
        tr("investigating", idempotency_key="fresh"),  # the refused note did not use the key
    ])
    assert [o for _, o, _ in out] == ["accepted", "accepted", "replayed", "refused", "refused", "accepted"]


def test_suppression_needs_evidence_and_future_expiry(spark):
    base = {"command": "suppress", "approver_user_id": 2, "reason_code": "R", "evidence_reference": "E"}
    out = replay(spark, [OPEN, dict(base, expires_at=T0)])
    assert out[-1][1] == "refused"
    out = replay(spark, [OPEN, dict(base, expires_at=T0 + dt.timedelta(days=1), evidence_reference=None)])
    assert out[-1][1] == "refused"
    out = replay(spark, [OPEN, dict(base, expires_at=T0 + dt.timedelta(days=1)), {"command": "assign",
                                                                                  "owner_user_id": 2}])
    assert out[1][2] == "suppressed" and out[2][2] == "suppressed"


def test_nothing_before_open_and_only_one_open(spark):
    out = replay(spark, [{"command": "assign", "owner_user_id": 2}, OPEN, dict(OPEN)])
    assert [o for _, o, _ in out] == ["refused", "accepted", "refused"]


def test_replay_remembers_only_keys_used_again():
    import numpy as np

    replay = lifecycle.EpisodeReplay()
    base = {"episode_id": 1, "to_state": None, "approver_ok": True, "suppress_ok": False}
    replay.step({**base, "command_id": 1, "command": "open", "idempotency_key": "k1", "key_used_again": np.False_})
    replay.step({**base, "command_id": 2, "command": "assign", "idempotency_key": "k2", "key_used_again": np.True_})
    replay.step({**base, "command_id": 3, "command": "assign", "idempotency_key": "k3"})
    assert replay.used_keys == {"k2": "assign", "k3": "assign"}
    again = replay.step({**base, "command_id": 4, "command": "assign", "idempotency_key": "k2",
                         "key_used_again": np.True_})
    assert again[0]["key_use"] == "replay"
