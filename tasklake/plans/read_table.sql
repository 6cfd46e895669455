-- Stored task rows created from 2026-03-01 (inclusive) to 2026-05-01 (exclusive), repeats kept.
SELECT tenant, id, typ, state, created_at, not_before, inactive_since FROM task
WHERE created_at >= TIMESTAMPTZ '2026-03-01 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-05-01 00:00:00+00'
