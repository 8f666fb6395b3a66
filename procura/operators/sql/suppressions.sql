-- with: _lifecycle_replay
-- Accepted suppressions with prior state and expiry status at 2026-06-30 08:00 UTC.
SELECT command_id, episode_id, state_before AS prior_state, reason_code, evidence_reference,
       effective_at AS starts_at, expires_at,
       (epoch_us(expires_at) - epoch_us(effective_at)) / 3600000000.0 AS hours,
       (effective_at <= TIMESTAMP '2026-06-30 08:00:00' AND TIMESTAMP '2026-06-30 08:00:00' < expires_at) AS in_effect,
       (expires_at <= TIMESTAMP '2026-06-30 08:00:00') AS expired,
       (effective_at <= TIMESTAMP '2026-06-30 08:00:00' AND TIMESTAMP '2026-06-30 08:00:00' < expires_at
        AND expires_at <= TIMESTAMP '2026-07-07 08:00:00') AS expiring_soon
FROM replay WHERE outcome = 'accepted' AND command = 'suppress'
