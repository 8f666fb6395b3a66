-- with: _lifecycle_replay
-- Approved resolutions, closures and suppressions with numbered resolution records.
, a AS (SELECT *, CASE WHEN command = 'suppress' THEN 'suppression' WHEN to_state = 'resolved' THEN 'resolution'
                       ELSE 'closure' END AS request_type
        FROM replay WHERE outcome = 'accepted'
          AND ((command = 'transition' AND to_state IN ('resolved', 'closed')) OR command = 'suppress'))
SELECT command_id, episode_id, request_type, actor_user_id AS requester_user_id, approver_user_id,
       'approved' AS outcome,
       CASE WHEN request_type = 'resolution'
            THEN CAST(row_number() OVER (PARTITION BY episode_id, request_type = 'resolution' ORDER BY replay_order)
                      AS INTEGER) END AS resolution_sequence,
       CASE WHEN request_type = 'resolution' THEN 'resolved' END AS resolution_category,
       CASE WHEN request_type = 'resolution' THEN 'unspecified' END AS cause_code
FROM a
