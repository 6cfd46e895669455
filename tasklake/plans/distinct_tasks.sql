-- One copy of every distinct task row.
SELECT DISTINCT tenant, id, typ, state, created_at, not_before, inactive_since FROM task
