-- The first of the seven days that models are tested on.
SELECT max(ts)::DATE - 6 FROM fact_air_quality
