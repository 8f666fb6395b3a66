-- with: _open_episodes
-- What became of every episode's opening: a new episode, or a link to the line's unclosed one.
SELECT episode_id, po_line_id, site_id, disposition, linked_episode_id, CAST(episode_sequence AS INTEGER)
  AS episode_sequence
FROM walk
