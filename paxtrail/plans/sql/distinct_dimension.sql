-- Distinct airport-to-province tuples.
SELECT DISTINCT jcszdm AS airport, sfxzqh AS province_code, sfm AS province FROM facilities
