-- with: _lifecycle_replay
-- Owner changes per episode, in replay order.
, a AS (SELECT * FROM replay WHERE outcome = 'accepted' AND command = 'assign')
SELECT episode_id, CAST(row_number() OVER w AS INTEGER) AS ownership_sequence,
       lag(owner_user_id) OVER w AS previous_owner_user_id, owner_user_id AS new_owner_user_id,
       effective_at AS effective_from, lead(effective_at) OVER w AS effective_to
FROM a WINDOW w AS (PARTITION BY episode_id ORDER BY replay_order)
