"""Input sources: the topic, stored tables, table replays and meter log folders."""
