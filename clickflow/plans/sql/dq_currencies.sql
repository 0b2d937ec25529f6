-- Distinct non-NULL currency texts, byte for byte.
SELECT DISTINCT currency FROM event_log WHERE currency IS NOT NULL
