-- with: _lifecycle_replay
-- Every command needing approval with its decision status and approver flags.
SELECT command_id, episode_id,
       CASE WHEN command = 'suppress' THEN 'suppression' WHEN to_state = 'resolved' THEN 'resolution'
            ELSE 'closure' END AS request_type,
       approver_user_id, CASE WHEN outcome = 'accepted' THEN 'decided' ELSE 'pending' END AS decision_status,
       coalesce(approver_user_id = actor_user_id, false) AS is_self_approval, approver_ok AS is_approver_valid
FROM replay
WHERE (command = 'transition' AND to_state IN ('resolved', 'closed')) OR command = 'suppress'
