"""Case (episode) lifecycle: replay of case-handling commands and the histories derived from it.

Commands arrive as users sent them: refused transitions, replays under a used
idempotency key, keys reused for other commands, invalid approvers.  The replay
walks each episode's commands in order through the state machine

    open -> assigned -> investigating -> action_agreed -> monitoring -> resolved -> closed
    resolved -> investigating (a reopen)
    any state but closed or suppressed -> suppressed (by its own command)

and classifies every command as accepted, replayed or refused.  Only the replay
itself is sequential; approver validity is computed beforehand with a join, and
every history (owners, actions, approvals, events) is derived afterwards from the
accepted commands with joins and window functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from procura.config import AsOf
from procura.functions.columns import days_between, hours_between, latest_by
from procura.functions.fold import fold_sorted_groups
from procura.functions.scan import spread_running_sums

STATES = ("open", "assigned", "investigating", "action_agreed", "monitoring", "resolved", "closed", "suppressed")

# Allowed transition edges (from, to).
EDGES = frozenset(
    {
        ("open", "assigned"),
        ("assigned", "investigating"),
        ("investigating", "action_agreed"),
        ("action_agreed", "monitoring"),
        ("monitoring", "resolved"),
        ("resolved", "closed"),
        ("resolved", "investigating"),
    }
)
APPROVAL_TARGETS = ("resolved", "closed")

ACCEPTED, REPLAYED, REFUSED = "accepted", "replayed", "refused"


# --------------------------------------------------------------------------- approver control


def approver_findings(commands: DataFrame, users: DataFrame) -> DataFrame:
    """Adds ``approver_reason``: the first failing approver control, NULL when the approver is valid.

    Valid: present, not the actor, a known human, active at the command's effective_at.
    """
    approvers = users.select(
        F.col("user_id").alias("_approver_id"),
        F.col("actor_type").alias("_approver_type"),
        F.col("active_from").alias("_approver_from"),
        F.col("active_to").alias("_approver_to"),
        F.lit(True).alias("_approver_known"),
    )
    joined = commands.join(approvers, commands["approver_user_id"] == approvers["_approver_id"], "left")
    t = F.col("effective_at")
    active = (F.col("_approver_from") <= t) & (F.col("_approver_to").isNull() | (t < F.col("_approver_to")))
    reason = (
        F.when(F.col("approver_user_id").isNull(), F.lit("APPROVER_MISSING"))
        .when(F.col("approver_user_id") == F.col("actor_user_id"), F.lit("SELF_APPROVAL"))
        .when(F.col("_approver_known").isNull(), F.lit("APPROVER_UNKNOWN"))
        .when(F.col("_approver_type") != "human", F.lit("APPROVER_NOT_HUMAN"))
        .when(~F.coalesce(active, F.lit(False)), F.lit("APPROVER_INACTIVE"))
    )
    return joined.withColumn("approver_reason", reason).drop(
        "_approver_id", "_approver_type", "_approver_from", "_approver_to", "_approver_known"
    )


def needs_approval():
    return ((F.col("command") == "transition") & F.col("to_state").isin(*APPROVAL_TARGETS)) | (
        F.col("command") == "suppress"
    )


def request_type():
    return (
        F.when(F.col("command") == "suppress", F.lit("suppression"))
        .when(F.col("to_state") == "resolved", F.lit("resolution"))
        .when(F.col("to_state") == "closed", F.lit("closure"))
    )


def approval_control_check(commands: DataFrame, users: DataFrame) -> DataFrame:
    """Commands needing approval whose approver fails a control, with the first failing reason."""
    checked = approver_findings(commands.filter(needs_approval()), users)
    return checked.filter(F.col("approver_reason").isNotNull()).select(
        "command_id", "episode_id", "approver_user_id", F.col("approver_reason").alias("reason")
    )


# --------------------------------------------------------------------------- replay


def next_state(state: str | None, row: dict) -> str | None:
    """State after applying ``row`` in ``state``, or None when the command is refused."""
    command = row["command"]
    if command == "open":
        return "open" if state is None else None
    if state is None:
        return None
    if command == "assign":
        if state == "closed":
            return None
        return "assigned" if state == "open" else state
    if command == "transition":
        target = row["to_state"]
        if (state, target) not in EDGES:
            return None
        if target in APPROVAL_TARGETS and not row["approver_ok"]:
            return None
        return target
    if command == "add_note":
        return state if state == "investigating" else None
    if command == "create_action":
        return "action_agreed" if state == "investigating" else None
    if command == "update_action":
        return state if state in ("action_agreed", "monitoring") else None
    if command == "add_observation":
        return state if state == "monitoring" else None
    if command == "suppress":
        if state in ("closed", "suppressed") or not row["suppress_ok"] or not row["approver_ok"]:
            return None
        return "suppressed"
    return None


class EpisodeReplay:
    """Replay state of one episode: its current state and the idempotency keys it has used.

    A key is remembered only when its row may be followed by another use of it: rows
    carrying ``key_used_again = False`` are the only use of their key in the episode,
    so nothing will ever look that key up.  Rows without the field (a stream, where a
    later batch may reuse any key) always remember it.  ``used_keys`` may be any object
    that looks keys up and stores them.
    """

    def __init__(self, state: str | None = None, used_keys: dict[str, str] | None = None, position: int = 0):
        self.state = state
        self.used_keys = {} if used_keys is None else used_keys
        self.position = position

    def step(self, row: dict) -> list[dict]:
        self.position += 1
        before = self.state
        key = row["idempotency_key"]
        if key is not None and key in self.used_keys:
            same = self.used_keys[key] == row["command"]
            return [self._out(row, REPLAYED if same else REFUSED, before, before, "replay" if same else "conflict")]
        after = next_state(before, row)
        if after is None:
            return [self._out(row, REFUSED, before, before, "first")]
        self.state = after
        again = row.get("key_used_again", True)
        if key is not None and (again is None or bool(again)):
            self.used_keys[key] = row["command"]
        return [self._out(row, ACCEPTED, before, after, "first")]

    def _out(self, row: dict, outcome: str, before: str | None, after: str | None, key_use: str) -> dict:
        return {
            "episode_id": row["episode_id"],
            "command_id": row["command_id"],
            "replay_order": self.position,
            "outcome": outcome,
            "state_before": before,
            "state_after": after,
            "key_use": key_use,
        }


REPLAY_SCHEMA = (
    "episode_id bigint, command_id bigint, replay_order int, outcome string, state_before string, "
    "state_after string, key_use string"
)


def replay_inputs(commands: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct commands with approver validity and suppression completeness precomputed."""
    checked = approver_findings(commands, users)
    complete = (
        F.col("reason_code").isNotNull()
        & F.col("evidence_reference").isNotNull()
        & F.col("expires_at").isNotNull()
        & (F.col("expires_at") > F.col("effective_at"))
    )
    return checked.withColumn("approver_ok", F.col("approver_reason").isNull()).withColumn(
        "suppress_ok", F.coalesce(complete, F.lit(False))
    )


def lifecycle_replay(commands: DataFrame, users: DataFrame) -> DataFrame:
    """Every distinct command with its replay outcome and the states around it.

    ``commands`` must hold one row per command_id.  The result keeps all command
    columns plus replay_order, outcome, state_before, state_after and key_use.
    """
    inputs = replay_inputs(commands, users)
    # Keys used more than once in their episode (a partially aggregated count), so the fold
    # remembers only those and its state does not grow with the episode's length.
    reused = (
        inputs.filter(F.col("idempotency_key").isNotNull())
        .groupBy("episode_id", "idempotency_key").agg(F.count(F.lit(1)).alias("_uses"))
        .filter(F.col("_uses") > 1)
        .select("episode_id", "idempotency_key", F.lit(True).alias("key_used_again"))
    )
    fold_in = inputs.select(
        "episode_id", "command_sequence", "command_id", "command", "idempotency_key", "to_state",
        "approver_ok", "suppress_ok",
    ).join(reused, ["episode_id", "idempotency_key"], "left").select(
        "episode_id", "command_sequence", "command_id", "command", "idempotency_key", "to_state",
        "approver_ok", "suppress_ok", F.coalesce("key_used_again", F.lit(False)).alias("key_used_again"),
    )
    outcomes = fold_sorted_groups(
        fold_in, ["episode_id"], ["command_sequence", "command_id"], EpisodeReplay, REPLAY_SCHEMA
    )
    return inputs.join(outcomes.drop("episode_id"), "command_id")


def accepted(replayed: DataFrame) -> DataFrame:
    return replayed.filter(F.col("outcome") == ACCEPTED)


# --------------------------------------------------------------------------- projections


def episode_projection(replayed: DataFrame) -> DataFrame:
    """Current state, owner, opening and closing of every episode with an accepted open."""
    opening = F.struct("po_line_id", "site_id", "candidate_score", "severity", F.col("effective_at").alias("opened_at"))
    # An episode has one accepted open, so a single pass finds it beside the latest state and owner.
    return accepted(replayed).groupBy("episode_id").agg(
        F.max(F.when(F.col("command") == "open", opening)).alias("opening"),
        F.max_by("state_after", "replay_order").alias("current_state"),
        F.max_by(F.when(F.col("command") == "assign", F.col("owner_user_id")),
                 F.when(F.col("command") == "assign", F.col("replay_order"))).alias("current_owner_user_id"),
        F.max(F.when((F.col("command") == "transition") & (F.col("to_state") == "closed"), F.col("effective_at"))).alias(
            "closed_at"
        ),
    ).filter(F.col("opening").isNotNull()).select(
        "episode_id", "opening.po_line_id", "opening.site_id", "current_state", "current_owner_user_id",
        "opening.candidate_score", "opening.severity", "opening.opened_at", "closed_at",
    )


def active_episode_link(projection: DataFrame) -> DataFrame:
    """The unclosed episode (suppressed counts as unclosed) per line and site; the latest opened wins."""
    unclosed = projection.filter(F.col("current_state") != "closed").select(
        "po_line_id", "site_id", "episode_id", "opened_at"
    )
    return latest_by(unclosed, ["po_line_id", "site_id"], [F.col("opened_at"), F.col("episode_id")]).select(
        "po_line_id", "site_id", "episode_id"
    )


class LineEpisodes:
    """Opening decisions of one line and site: at most one opened episode is unclosed at a time."""

    def __init__(self):
        self.current = None
        self.current_closed = None
        self.sequence = 0

    def step(self, row: dict) -> list[dict]:
        opened_at = row["opened_at"]
        if self.current is not None and (self.current_closed is None or self.current_closed >= opened_at):
            return [{"episode_id": row["episode_id"], "disposition": "candidate_linked",
                     "linked_episode_id": self.current, "episode_sequence": None}]
        self.sequence += 1
        self.current, self.current_closed = row["episode_id"], row["closed_at"]
        return [{"episode_id": row["episode_id"], "disposition": "opened-new-episode",
                 "linked_episode_id": None, "episode_sequence": self.sequence}]


def open_episodes(projection: DataFrame) -> DataFrame:
    """Opening disposition per episode: a new episode, or a link to the line's unclosed one.

    Opens are taken per line and site in effective_at, then episode_id order; an
    open links when an earlier opened episode of the line is not closed before it.
    """
    rows = projection.select("episode_id", "po_line_id", "site_id", "opened_at", "closed_at")
    decided = fold_sorted_groups(
        rows, ["po_line_id", "site_id"], ["opened_at", "episode_id"], LineEpisodes,
        "episode_id bigint, disposition string, linked_episode_id bigint, episode_sequence int",
    )
    return rows.select("episode_id", "po_line_id", "site_id").join(decided, "episode_id")


def command_idempotency(replayed: DataFrame) -> DataFrame:
    return replayed.select("command_id", "episode_id", "idempotency_key", "key_use")


def ownership_history(replayed: DataFrame) -> DataFrame:
    """Accepted owner assignments per episode with the previous owner and validity span."""
    assigns = accepted(replayed).filter(F.col("command") == "assign")
    w = Window.partitionBy("episode_id").orderBy("replay_order")
    return assigns.select(
        "episode_id",
        F.row_number().over(w).cast("int").alias("ownership_sequence"),
        F.lag("owner_user_id").over(w).alias("previous_owner_user_id"),
        F.col("owner_user_id").alias("new_owner_user_id"),
        F.col("effective_at").alias("effective_from"),
        F.lead("effective_at").over(w).alias("effective_to"),
        "replay_order",
    )


ACTION_CATEGORIES = {
    "add_note": "note",
    "create_action": "action_agreement",
    "update_action": "action_update",
    "add_observation": "monitoring_observation",
}


def action_log(replayed: DataFrame) -> DataFrame:
    """Accepted notes, agreements, updates and observations; agreements and updates named by a later update are superseded."""
    acts = accepted(replayed).filter(F.col("command").isin(*ACTION_CATEGORIES))
    superseding = (
        acts.filter((F.col("command") == "update_action") & F.col("supersedes_action_id").isNotNull())
        .groupBy("episode_id", F.col("supersedes_action_id").alias("command_id"))
        .agg(F.max("replay_order").alias("_superseded_by"))
    )
    category = F.create_map(*[F.lit(x) for kv in ACTION_CATEGORIES.items() for x in kv])[F.col("command")]
    w = Window.partitionBy("episode_id").orderBy("replay_order")
    superseded = F.col("command").isin("create_action", "update_action") & (
        F.coalesce(F.col("_superseded_by"), F.lit(-1)) > F.col("replay_order")
    )
    return acts.join(superseding, ["episode_id", "command_id"], "left").select(
        "episode_id",
        F.row_number().over(w).cast("int").alias("action_sequence"),
        "command_id",
        category.alias("category"),
        F.when(superseded, F.lit("superseded")).otherwise(F.lit("active")).alias("status"),
        "due_at",
        "reason_text",
        "payload",
        "command_sequence",
        "replay_order",
    )


def suppressions(replayed: DataFrame, as_of: AsOf) -> DataFrame:
    """Accepted suppressions with prior state, evidence and expiry status at as-of."""
    t = F.lit(as_of.instant)
    soon = F.lit(as_of.instant) + F.expr("INTERVAL 7 DAYS")
    sup = accepted(replayed).filter(F.col("command") == "suppress")
    in_effect = (F.col("effective_at") <= t) & (t < F.col("expires_at"))
    return sup.select(
        "command_id",
        "episode_id",
        F.col("state_before").alias("prior_state"),
        "reason_code",
        "evidence_reference",
        F.col("effective_at").alias("starts_at"),
        "expires_at",
        hours_between("expires_at", "effective_at").alias("hours"),
        in_effect.alias("in_effect"),
        (F.col("expires_at") <= t).alias("expired"),
        (in_effect & (F.col("expires_at") <= soon)).alias("expiring_soon"),
    )


def approvals_and_resolutions(replayed: DataFrame) -> DataFrame:
    """Approval request and decision for each accepted resolution, closure or suppression."""
    acc = accepted(replayed).filter(needs_approval())
    is_resolution = (F.col("command") == "transition") & (F.col("to_state") == "resolved")
    w = Window.partitionBy("episode_id").orderBy("replay_order")
    number = F.sum(is_resolution.cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0))
    return acc.select(
        "command_id",
        "episode_id",
        request_type().alias("request_type"),
        F.col("actor_user_id").alias("requester_user_id"),
        "approver_user_id",
        F.lit("approved").alias("outcome"),
        F.when(is_resolution, number).cast("int").alias("resolution_sequence"),
        F.when(is_resolution, F.lit("resolved")).alias("resolution_category"),
        F.when(is_resolution, F.lit("unspecified")).alias("cause_code"),
        "command_sequence",
        "replay_order",
    )


EVENT_TYPES = {
    "open": "episode_opened",
    "assign": "owner_assigned",
    "add_note": "note_added",
    "update_action": "action_recorded",
    "add_observation": "observation_added",
    "suppress": "state_changed",
}


def audit_event_log(replayed: DataFrame) -> DataFrame:
    """Numbered event envelope per episode; an agreement emits a state change, then the action."""
    acc = accepted(replayed)
    mapped = F.create_map(*[F.lit(x) for kv in EVENT_TYPES.items() for x in kv])[F.col("command")]
    single = F.when(
        F.col("command") == "transition",
        F.when((F.col("state_before") == "resolved") & (F.col("to_state") == "investigating"), F.lit("reopened"))
        .otherwise(F.lit("state_changed")),
    ).otherwise(mapped)

    def event(kind, before, after, sub):
        return F.struct(kind.alias("event_type"), before.alias("before_state"), after.alias("after_state"),
                        F.lit(sub).alias("sub"))

    events = F.when(
        F.col("command") == "create_action",
        F.array(
            event(F.lit("state_changed"), F.col("state_before"), F.col("state_after"), 1),
            event(F.lit("action_recorded"), F.col("state_after"), F.col("state_after"), 2),
        ),
    ).otherwise(F.array(event(single, F.col("state_before"), F.col("state_after"), 1)))
    exploded = acc.select(
        "episode_id", "command_id", "effective_at", "actor_user_id", "reason_code", "reason_text", "payload",
        "replay_order", F.inline(events),
    )
    w = Window.partitionBy("episode_id").orderBy("replay_order", "sub")
    return exploded.select(
        "episode_id",
        F.row_number().over(w).cast("int").alias("event_sequence"),
        "command_id",
        "event_type",
        "effective_at",
        "actor_user_id",
        "reason_code",
        "before_state",
        "after_state",
        "reason_text",
        "payload",
    )


def available_actions(projection: DataFrame, replayed: DataFrame) -> DataFrame:
    """What may be done next on each episode in its current state."""
    agreements = (
        accepted(replayed).filter(F.col("command") == "create_action").select("episode_id").distinct()
        .withColumn("has_agreement", F.lit(True))
    )
    s = F.col("current_state")
    has = F.coalesce(F.col("has_agreement"), F.lit(False))
    return projection.join(agreements, "episode_id", "left").select(
        "episode_id",
        "current_state",
        (s != "closed").alias("can_assign"),
        (s == "assigned").alias("can_investigate"),
        (s == "investigating").alias("can_note"),
        (s == "investigating").alias("can_agree_action"),
        (s.isin("action_agreed", "monitoring") & has).alias("can_update_action"),
        (s == "action_agreed").alias("can_monitor"),
        (s == "monitoring").alias("can_observe"),
        (s == "monitoring").alias("can_resolve"),
        (s == "resolved").alias("can_close"),
        (s == "resolved").alias("can_reopen"),
        (~s.isin("closed", "suppressed")).alias("can_suppress"),
    )


def latest_action_agreement(replayed: DataFrame) -> DataFrame:
    """Most recent accepted agreement or update per episode (highest command_sequence, then id)."""
    acts = accepted(replayed).filter(F.col("command").isin("create_action", "update_action"))
    return latest_by(
        acts.select("episode_id", "command_id", "command_sequence", "due_at", "payload"),
        ["episode_id"],
        [F.col("command_sequence"), F.col("command_id")],
    ).select("episode_id", "command_id", "due_at", "payload")


def recurrence_check(commands: DataFrame, projection: DataFrame) -> DataFrame:
    """Episodes whose named predecessor is itself, unknown, of another line, or not closed before it opened."""
    opens = commands.filter((F.col("command") == "open") & F.col("predecessor_episode_id").isNotNull()).select(
        "episode_id", "predecessor_episode_id", "po_line_id", "site_id", "effective_at"
    )
    known = latest_by(
        commands.filter(F.col("command") == "open").select(
            F.col("episode_id").alias("predecessor_episode_id"),
            F.col("po_line_id").alias("p_line"),
            F.col("site_id").alias("p_site"),
            F.col("command_sequence").alias("p_seq"),
            F.col("command_id").alias("p_cmd"),
        ),
        ["predecessor_episode_id"],
        [-F.col("p_seq"), -F.col("p_cmd")],
    ).withColumn("p_known", F.lit(True))
    closes = projection.select(F.col("episode_id").alias("predecessor_episode_id"), F.col("closed_at").alias("p_closed"))
    joined = opens.join(known, "predecessor_episode_id", "left").join(closes, "predecessor_episode_id", "left")
    reason = (
        F.when(F.col("predecessor_episode_id") == F.col("episode_id"), F.lit("SELF_PREDECESSOR"))
        .when(F.col("p_known").isNull(), F.lit("UNKNOWN_PREDECESSOR"))
        .when(~F.col("po_line_id").eqNullSafe(F.col("p_line")) | ~F.col("site_id").eqNullSafe(F.col("p_site")),
              F.lit("OTHER_LINE"))
        .when(F.col("p_closed").isNull() | (F.col("p_closed") > F.col("effective_at")), F.lit("PREDECESSOR_NOT_CLOSED"))
    )
    return joined.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(
        "episode_id", "predecessor_episode_id", "reason"
    )


def sla_status(replayed: DataFrame, projection: DataFrame, as_of: AsOf) -> DataFrame:
    """Service-level status per episode from its action obligations (agreements and updates with a due time).

    An obligation is open while it is not superseded and the episode has not reached
    resolved, closed or suppressed.  'breached' when an open obligation was due
    before as-of; else 'active' when one exists; else 'not_tracked'.
    """
    t = F.lit(as_of.instant)
    obligations = action_log(replayed).filter(
        F.col("category").isin("action_agreement", "action_update") & F.col("due_at").isNotNull()
    )
    finished = projection.select("episode_id", F.col("current_state").isin("resolved", "closed", "suppressed").alias("_done"))
    ob = obligations.join(finished, "episode_id").withColumn(
        "_open", (F.col("status") == "active") & ~F.col("_done")
    )
    per_episode = ob.groupBy("episode_id").agg(
        F.count(F.lit(1)).alias("obligation_count"),
        F.count_if(F.col("_open")).alias("open_obligation_count"),
        F.count_if(F.col("_open") & (F.col("due_at") < t)).alias("breached_obligation_count"),
        F.min(F.when(F.col("_open"), F.col("due_at"))).alias("earliest_open_due_at"),
    )
    joined = projection.select("episode_id").join(per_episode, "episode_id", "left").na.fill(
        0, ["obligation_count", "open_obligation_count", "breached_obligation_count"]
    )
    status = (
        F.when(F.col("breached_obligation_count") > 0, F.lit("breached"))
        .when(F.col("open_obligation_count") > 0, F.lit("active"))
        .otherwise(F.lit("not_tracked"))
    )
    return joined.select(
        "episode_id",
        status.alias("sla_status"),
        F.col("obligation_count").cast("bigint"),
        F.col("open_obligation_count").cast("bigint"),
        F.col("breached_obligation_count").cast("bigint"),
        "earliest_open_due_at",
    )


def sequence_numbers(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Gapless per-episode numbers for new commands, continuing after each episode's stored maximum."""
    top = stored.groupBy("episode_id").agg(F.max("command_sequence").alias("_top"))
    w = Window.partitionBy("episode_id").orderBy("command_sequence", "command_id")
    return new.join(top, "episode_id", "left").select(
        "command_id",
        "episode_id",
        (F.coalesce(F.col("_top"), F.lit(0)) + F.row_number().over(w)).cast("bigint").alias("assigned_number"),
    )


def history_mutation_audit(previous: DataFrame, current: DataFrame, key: str = "command_id") -> DataFrame:
    """Rows of ``previous`` missing from ``current``: 'deleted' when the id is gone, else 'modified'.

    Rows compare on every column with NULL equal to NULL (set difference semantics).
    """
    gone = previous.exceptAll(current).select(key).distinct()
    ids_now = current.select(key).distinct().withColumn("_present", F.lit(True))
    return gone.join(ids_now, key, "left").select(
        key, F.when(F.col("_present"), F.lit("modified")).otherwise(F.lit("deleted")).alias("change")
    )


def kpi_lifecycle(projection: DataFrame, events: DataFrame, as_of: AsOf) -> DataFrame:
    """Mean open age, days to first resolution and to closure, and reopen rate; one row."""
    t = F.lit(as_of.instant)
    per_episode = events.groupBy("episode_id").agg(
        F.min(
            F.when((F.col("event_type") == "state_changed") & (F.col("after_state") == "resolved"), F.col("effective_at"))
        ).alias("first_resolved_at"),
        F.max((F.col("event_type") == "reopened").cast("int")).alias("reopened"),
    )
    e = projection.join(per_episode, "episode_id", "left")
    resolved = F.col("first_resolved_at").isNotNull()
    return e.agg(
        F.avg(F.when(F.col("current_state") != "closed", days_between(t, "opened_at"))).alias("mean_age_days"),
        F.avg(F.when(resolved, days_between("first_resolved_at", "opened_at"))).alias("mean_days_to_first_resolution"),
        F.avg(F.when(F.col("closed_at").isNotNull(), days_between("closed_at", "opened_at"))).alias("mean_days_to_close"),
        (F.sum(F.when(resolved & (F.col("reopened") == 1), 1).otherwise(0))
         / F.nullif(F.sum(resolved.cast("int")), F.lit(0))).cast("double").alias("reopen_rate"),
    )


def lifecycle_bottlenecks(replayed: DataFrame, as_of: AsOf) -> DataFrame:
    """Per state but closed: its stays, how many still run, and how long they last in hours.

    A stay lasts from the command that brought a case into the state to the next one that changed its state.  Stays
    that begin after as-of are left out; those without an end by then are running.  A case can stay several times.
    """
    t = F.lit(as_of.instant)
    moves = accepted(replayed).filter(~F.col("state_after").eqNullSafe(F.col("state_before")))
    following = F.lead("effective_at").over(Window.partitionBy("episode_id").orderBy("replay_order"))
    stays = moves.select(
        F.col("state_after").alias("state"), "episode_id", "replay_order", F.col("effective_at").alias("started"),
        following.alias("ended")).filter((F.col("started") <= t) & (F.col("state") != "closed"))
    running = F.coalesce(F.col("ended") > t, F.lit(True))
    stays = stays.select("*", running.alias("running"), F.when(~running, hours_between("ended", "started")).alias("hours"))
    # The median is exact, from the places of the middle stays; a state's stays never meet in one task.
    finished = stays.filter(~F.col("running")).select("state", "hours", "episode_id", "replay_order")
    placed = spread_running_sums(
        finished, ["state"], [F.col("hours"), F.col("episode_id"), F.col("replay_order")], {"place": F.lit(1)})
    sizes = finished.groupBy("state").agg(F.count(F.lit(1)).alias("n"))
    medians = placed.join(sizes, "state").filter(
        F.abs(2 * F.col("place") - F.col("n") - 1) <= 1).groupBy("state").agg(F.avg("hours").alias("median_hours"))
    return stays.groupBy("state").agg(
        F.count(F.lit(1)).alias("stay_count"), F.count_distinct("episode_id").alias("episode_count"),
        F.count_if("running").alias("running_count"), F.avg("hours").alias("mean_hours"),
        F.min(F.when(F.col("running"), F.col("started"))).alias("oldest"),
    ).join(medians, "state", "left").select(
        "state", "stay_count", "episode_count", "running_count", "mean_hours", "median_hours",
        hours_between(t, "oldest").alias("longest_running_hours"))
