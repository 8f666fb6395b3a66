-- with: _lifecycle_replay
-- Approval requests, self-approvals and invalid approvers by request type and decision status.
, a AS (
  SELECT command_id,
         CASE WHEN command = 'suppress' THEN 'suppression' WHEN to_state = 'resolved' THEN 'resolution'
              ELSE 'closure' END AS request_type,
         CASE WHEN outcome = 'accepted' THEN 'decided' ELSE 'pending' END AS decision_status,
         coalesce(approver_user_id = actor_user_id, false) AS self_approval, approver_ok
  FROM replay WHERE (command = 'transition' AND to_state IN ('resolved', 'closed')) OR command = 'suppress'
)
SELECT request_type, decision_status, count(DISTINCT command_id) AS request_count,
       count(DISTINCT command_id) FILTER (WHERE self_approval) AS self_approval_count,
       count(DISTINCT command_id) FILTER (WHERE NOT approver_ok) AS invalid_approver_count
FROM a GROUP BY request_type, decision_status
