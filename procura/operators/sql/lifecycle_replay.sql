-- with: _lifecycle_replay
-- Every distinct command with its outcome and the states around it.
SELECT episode_id, command_id, command, outcome, state_before, state_after FROM replay
