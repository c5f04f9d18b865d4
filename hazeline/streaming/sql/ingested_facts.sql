-- The facts that the ingest stores, apart from their ids.
SELECT * EXCLUDE (broker_ts) FROM ${accepted_readings}
